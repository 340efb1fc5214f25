SELECT *, row_number() OVER (ORDER BY round(weighted_rating, 9) DESC, title) AS rank_no
FROM (
    SELECT title, count(*) AS n_ratings, avg(rating) AS avg_rating,
           (sum(rating) + 5 * (SELECT avg(rating) FROM titled)) / (count(*) + 5) AS weighted_rating
    FROM titled GROUP BY title
)
