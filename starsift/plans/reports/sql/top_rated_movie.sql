SELECT title, avg_rating, n_ratings,
       concat(title, ' is the highest rated movie with an average rating of ',
              round(avg_rating::DECIMAL(30, 12), 1),
              ' among movies with at least 5 ratings.', chr(9)) AS report_line
FROM (
    SELECT * FROM @movie_rating_report WHERE n_ratings >= 5 AND avg_rating > 0
    ORDER BY avg_rating DESC, title LIMIT 1
)
WHERE title <> ''
