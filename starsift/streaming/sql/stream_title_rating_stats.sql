WITH figures AS (
    SELECT title, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM delivered_ratings GROUP BY title
)
SELECT *, title <> '' AND title IS NOT DISTINCT FROM (
    SELECT title FROM figures WHERE n_ratings >= 5 AND avg_rating > 0
    ORDER BY avg_rating DESC, title LIMIT 1
) AS is_best
FROM figures
