SELECT title,
       coalesce(avg(rating) FILTER (gender = 'M'), 0) AS male_avg,
       coalesce(avg(rating) FILTER (gender = 'F'), 0) AS female_avg
FROM titled JOIN stored_users USING (user_id) WHERE gender IS NOT NULL GROUP BY title
