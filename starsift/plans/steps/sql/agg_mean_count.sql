SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM counted GROUP BY movie_id
