SELECT user_id, movie_id, ts, rating, min(batch_no) AS first_batch_no
FROM counted WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
