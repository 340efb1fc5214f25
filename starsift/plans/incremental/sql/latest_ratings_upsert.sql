SELECT user_id, movie_id, rating, ts, batch_no, min(ts) OVER pair AS first_ts
FROM timed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY ts DESC, batch_no DESC, rating DESC) = 1
