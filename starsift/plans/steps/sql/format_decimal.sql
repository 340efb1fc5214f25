SELECT title, round(avg(rating)::DECIMAL(30, 12), 1)::VARCHAR AS one_decimal,
       round(avg(rating)::DECIMAL(30, 12), 2)::VARCHAR AS two_decimals
FROM titled GROUP BY title
