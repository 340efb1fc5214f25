SELECT user_id, movie_id, rating, ts FROM parsed_ratings WHERE rating IS NOT NULL
