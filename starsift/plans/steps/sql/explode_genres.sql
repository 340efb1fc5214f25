SELECT movie_id, unnest(items) AS genre FROM stored_movies JOIN genre_items USING (genres)
