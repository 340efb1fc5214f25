SELECT title,
       avg(rating) FILTER (age_band = '0-18') AS avg_0_18,
       avg(rating) FILTER (age_band = '18-35') AS avg_18_35,
       avg(rating) FILTER (age_band = '35-50') AS avg_35_50,
       avg(rating) FILTER (age_band = '50+') AS avg_50_plus
FROM titled JOIN stored_users USING (user_id) WHERE age IS NOT NULL GROUP BY title
