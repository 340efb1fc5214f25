SELECT concat(title, chr(9), 'Average rating: ', round(avg(rating)::DECIMAL(30, 12), 1),
              ' (Total ratings: ', count(*), ')') AS report_line
FROM titled GROUP BY title
UNION ALL
SELECT concat(title, ' is the highest rated movie with an average rating of ',
              round(avg_rating::DECIMAL(30, 12), 1),
              ' among movies with at least 5 ratings.', chr(9))
FROM @agg_argmax
