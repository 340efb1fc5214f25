SELECT movie_id, title, genres FROM stored_movies
