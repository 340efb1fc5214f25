SELECT user_id, movie_id, rating, ts, batch_no, title, genres, gender, age_band
FROM ratings LEFT JOIN stored_movies USING (movie_id) LEFT JOIN stored_users USING (user_id)
