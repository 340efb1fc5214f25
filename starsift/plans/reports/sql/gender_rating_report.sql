SELECT title,
       coalesce(avg(rating) FILTER (upper(gender) = 'M'), 0) AS male_avg,
       coalesce(avg(rating) FILTER (upper(gender) = 'F'), 0) AS female_avg,
       concat(title, chr(9), 'Male: ', round(male_avg::DECIMAL(30, 12), 2),
              ', Female: ', round(female_avg::DECIMAL(30, 12), 2)) AS report_line
FROM delivered_ratings JOIN delivered_users USING (user_id) GROUP BY title
