SELECT gender, age_band, (row_number() OVER audience)::INTEGER AS rank_no,
       title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM titled JOIN stored_users USING (user_id) WHERE gender IN ('M', 'F') AND age IS NOT NULL
GROUP BY gender, age_band, title HAVING n_ratings >= 5
WINDOW audience AS (PARTITION BY gender, age_band ORDER BY avg(rating) DESC, title)
QUALIFY rank_no <= 5
