SELECT genre, (row_number() OVER best)::INTEGER AS rank_no,
       title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM titled JOIN movie_genres USING (movie_id)
GROUP BY genre, title HAVING n_ratings >= 5
WINDOW best AS (PARTITION BY genre ORDER BY avg(rating) DESC, title)
QUALIFY rank_no <= 5
