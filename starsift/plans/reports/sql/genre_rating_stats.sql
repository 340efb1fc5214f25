SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM (
    SELECT unnest(items) AS genre, rating
    FROM counted JOIN stored_movies USING (movie_id) JOIN genre_items USING (genres)
)
GROUP BY genre
