SELECT *, n_ratings * sum(n_ratings) OVER () / (
    sum(n_ratings) OVER (PARTITION BY occupation) * sum(n_ratings) OVER (PARTITION BY genre)
) AS lift
FROM (
    SELECT occupation, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM counted JOIN movie_genres USING (movie_id) JOIN stored_users USING (user_id)
    WHERE occupation IS NOT NULL GROUP BY ALL
)
