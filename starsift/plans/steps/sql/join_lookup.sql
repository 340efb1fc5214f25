SELECT user_id, movie_id, rating, title FROM titled
