SELECT movie_id,
       coalesce(avg(rating) FILTER (gender = 'M'), 0) AS male_avg,
       coalesce(avg(rating) FILTER (gender = 'F'), 0) AS female_avg
FROM counted LEFT JOIN stored_users USING (user_id) GROUP BY movie_id
