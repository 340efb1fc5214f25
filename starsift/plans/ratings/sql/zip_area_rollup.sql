WITH areas AS (
    SELECT user_id, unnest(
        if(code SIMILAR TO '[0-9]{5}(-[0-9]{4})?', [code[:1], code[:3], code[:5]], ['unknown'])
    ) AS zip_area
    FROM (SELECT user_id, trim(zip_code, ' ') AS code FROM stored_users)
)
SELECT zip_area, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (rating IS NOT NULL) AS n_raters,
       count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM areas LEFT JOIN counted USING (user_id) GROUP BY zip_area
