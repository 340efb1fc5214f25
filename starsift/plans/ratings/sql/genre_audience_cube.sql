WITH described AS (
    SELECT user_id, movie_id, rating, coalesce(gender, 'other') AS gender,
           coalesce(age_band, 'unknown') AS age_band
    FROM counted SEMI JOIN movie_genres USING (movie_id) LEFT JOIN stored_users USING (user_id)
)
SELECT genre, gender, age_band, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
       avg(rating) AS avg_rating
FROM described JOIN movie_genres USING (movie_id) GROUP BY genre, CUBE (gender, age_band)
UNION ALL
SELECT NULL, gender, age_band, count(*), count(DISTINCT user_id), avg(rating)
FROM described GROUP BY CUBE (gender, age_band) HAVING count(*) > 0
