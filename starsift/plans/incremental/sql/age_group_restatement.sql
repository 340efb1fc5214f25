WITH banded AS (
    SELECT title, rating, s.age_band AS old_band, coalesce(d.age_band, s.age_band) AS new_band
    FROM titled t
    LEFT JOIN stored_users s ON s.user_id = t.user_id
    LEFT JOIN delivered_users d ON d.user_id = t.user_id::VARCHAR
)
SELECT title, age_band,
       count(*) FILTER (old_band = age_band) AS old_n,
       avg(rating) FILTER (old_band = age_band) AS old_avg,
       count(*) FILTER (new_band = age_band) AS new_n,
       avg(rating) FILTER (new_band = age_band) AS new_avg
FROM (SELECT *, unnest(list_distinct([old_band, new_band])) AS age_band FROM banded)
GROUP BY title, age_band HAVING bool_or(old_band IS DISTINCT FROM new_band)
