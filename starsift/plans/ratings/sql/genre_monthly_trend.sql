WITH rated AS (
    SELECT genre, date_trunc('month', day)::DATE AS month_start, count(*) AS n, sum(rating) AS total
    FROM timed JOIN movie_genres USING (movie_id) GROUP BY ALL
),
calendar AS (
    SELECT genre,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM rated GROUP BY genre
)
SELECT genre, month_start, coalesce(n, 0) AS n_ratings, total / n AS avg_rating,
       sum(total) OVER recent / sum(n) OVER recent AS trailing_avg
FROM calendar LEFT JOIN rated USING (genre, month_start)
WINDOW recent AS (PARTITION BY genre ORDER BY month_start ROWS 2 PRECEDING)
