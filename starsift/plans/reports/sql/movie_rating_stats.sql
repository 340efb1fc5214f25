SELECT title, avg(rating) AS avg_rating, count(*) AS n_ratings FROM titled GROUP BY title
