WITH accepted AS (
    SELECT * FROM timed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    QUALIFY ts > coalesce(max(ts) OVER (
        PARTITION BY user_id, movie_id ORDER BY batch_no, ts, rating DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)
)
SELECT user_id, movie_id, ts, batch_no, lag(ts) OVER pair AS old_ts,
       lag(rating) OVER pair AS old_rating, rating AS new_rating
FROM accepted WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY ts)
QUALIFY old_rating <> new_rating
