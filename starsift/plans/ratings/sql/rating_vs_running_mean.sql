SELECT user_id, movie_id, rating, ts,
       count(*) OVER earlier AS n_before, avg(rating) OVER earlier AS avg_before
FROM timed WHERE movie_id IS NOT NULL
WINDOW earlier AS (
    PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
