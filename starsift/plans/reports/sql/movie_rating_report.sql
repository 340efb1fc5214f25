SELECT title, avg(rating) AS avg_rating, count(*) AS n_ratings,
       concat(title, chr(9), 'Average rating: ', round(avg_rating::DECIMAL(30, 12), 1),
              ' (Total ratings: ', n_ratings, ')') AS report_line
FROM delivered_ratings GROUP BY title
