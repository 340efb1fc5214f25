SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings,
       concat(genre, chr(9), 'Avg: ', round(avg_rating::DECIMAL(30, 12), 2),
              ', Count: ', n_ratings) AS report_line
FROM (SELECT unnest(items) AS genre, rating FROM delivered_ratings JOIN genre_items USING (genres))
GROUP BY genre
