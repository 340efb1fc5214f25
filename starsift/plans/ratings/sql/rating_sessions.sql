WITH seconds AS (
    SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM (SELECT DISTINCT user_id, ts FROM timed)
),
numbered AS (
    SELECT user_id, ts,
           1 + count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM seconds
)
SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM timed JOIN numbered USING (user_id, ts) GROUP BY ALL
