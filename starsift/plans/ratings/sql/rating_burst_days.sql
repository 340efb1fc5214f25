WITH busy AS (
    SELECT movie_id, day AS rating_day, count(*) AS n_ratings,
           count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating
    FROM timed WHERE movie_id IS NOT NULL GROUP BY ALL HAVING n_ratings >= 10
)
SELECT busy.*, count(t.rating) AS n_prior, avg(t.rating) AS avg_prior
FROM busy LEFT JOIN timed t ON t.movie_id = busy.movie_id AND rating_day - t.day BETWEEN 1 AND 28
GROUP BY ALL HAVING 28 * max(n_ratings) > 5 * n_prior
