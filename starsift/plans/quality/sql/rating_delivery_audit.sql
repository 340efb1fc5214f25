WITH copies AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, movie_id, rating, ts ORDER BY batch_no) AS nth
    FROM ratings
),
batches AS (
    SELECT batch_no, max(max(ts) FILTER (ts BETWEEN 1 AND 4000000000)) OVER (
        ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_before
    FROM ratings GROUP BY batch_no
)
SELECT batch_no, count(*) AS n_rows,
       count(*) FILTER (
           user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL
       ) AS n_incomplete,
       count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS n_off_scale,
       count(*) FILTER (ts NOT BETWEEN 1 AND 4000000000) AS n_bad_time,
       count(movie_id) FILTER (
           movie_id NOT IN (SELECT movie_id FROM stored_movies)
       ) AS n_unknown_movie,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM stored_users)) AS n_unknown_user,
       count(*) FILTER (nth > 1) AS n_repeats,
       count(*) FILTER (ts >= 1 AND ts < latest_before) AS n_late
FROM copies JOIN batches USING (batch_no) GROUP BY batch_no
