WITH used AS (
    SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_avg
    FROM counted WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
favourites AS (
    SELECT user_id, genre FROM used JOIN movie_genres USING (movie_id) GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, avg(movie_avg) AS crowd_avg, genre AS favourite_genre
FROM used LEFT JOIN favourites USING (user_id) GROUP BY user_id, genre
