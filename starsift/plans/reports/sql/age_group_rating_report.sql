SELECT title,
       avg(rating) FILTER (age_band = '0-18') AS avg_0_18,
       avg(rating) FILTER (age_band = '18-35') AS avg_18_35,
       avg(rating) FILTER (age_band = '35-50') AS avg_35_50,
       avg(rating) FILTER (age_band = '50+') AS avg_50_plus,
       concat(title, chr(9),
              '0-18: ', coalesce(round(avg_0_18::DECIMAL(30, 12), 2)::VARCHAR, 'NA'),
              '  18-35: ', coalesce(round(avg_18_35::DECIMAL(30, 12), 2)::VARCHAR, 'NA'),
              '  35-50: ', coalesce(round(avg_35_50::DECIMAL(30, 12), 2)::VARCHAR, 'NA'),
              '  50+: ', coalesce(round(avg_50_plus::DECIMAL(30, 12), 2)::VARCHAR, 'NA')
       ) AS report_line
FROM delivered_ratings JOIN delivered_users USING (user_id) WHERE age IS NOT NULL GROUP BY title
