SELECT movie_id, coalesce(avg(rating), 0) AS avg_rating
FROM stored_movies LEFT JOIN counted USING (movie_id) GROUP BY movie_id
