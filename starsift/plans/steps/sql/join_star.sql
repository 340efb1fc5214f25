SELECT user_id, movie_id, rating, title, gender, age_band
FROM titled JOIN stored_users USING (user_id)
