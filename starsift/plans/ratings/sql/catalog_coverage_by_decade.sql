WITH sized AS (
    SELECT try_cast(regexp_extract(trim(title, ' '), '\(([0-9]{4})\)$', 1) AS INTEGER) // 10 * 10
               AS release_decade,
           count(rating) AS n, sum(rating) AS total
    FROM stored_movies LEFT JOIN counted USING (movie_id) GROUP BY movie_id, title
),
placed AS (
    SELECT *,
           row_number() OVER (decade ORDER BY n DESC) <= ceil(count(*) OVER decade / 10) AS is_top
    FROM sized WINDOW decade AS (PARTITION BY release_decade)
)
SELECT release_decade, count(*) AS n_movies, count(*) FILTER (n = 0) AS n_unrated,
       count(*) FILTER (n BETWEEN 1 AND 4) AS n_thin, sum(n)::BIGINT AS n_ratings,
       sum(total) / nullif(sum(n), 0) AS avg_rating,
       sum(n) FILTER (is_top) / nullif(sum(n), 0) AS top_tenth_share
FROM placed GROUP BY release_decade
