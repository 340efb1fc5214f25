SELECT c.movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT rating_day) AS n_burst_days, count(rating_day) AS n_in_bursts,
       avg(rating) FILTER (rating_day IS NULL) AS calm_avg
FROM counted c
LEFT JOIN @rating_burst_days b
    ON b.movie_id = c.movie_id AND ts > 0 AND rating_day - DATE '1970-01-01' = ts // 86400
GROUP BY c.movie_id HAVING n_in_bursts > 0
