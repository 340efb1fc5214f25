WITH cells AS (
    SELECT title, age_band, round(avg(rating)::DECIMAL(30, 12), 2)::VARCHAR AS mean
    FROM titled JOIN stored_users USING (user_id) WHERE age IS NOT NULL GROUP BY ALL
)
SELECT title, concat(
    title, chr(9),
    '0-18: ', coalesce(max(mean) FILTER (age_band = '0-18'), 'NA'),
    '  18-35: ', coalesce(max(mean) FILTER (age_band = '18-35'), 'NA'),
    '  35-50: ', coalesce(max(mean) FILTER (age_band = '35-50'), 'NA'),
    '  50+: ', coalesce(max(mean) FILTER (age_band = '50+'), 'NA')
) AS report_line
FROM cells GROUP BY title
