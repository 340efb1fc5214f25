WITH sides AS (
    SELECT title, gender, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS variance,
           min(rating) < max(rating) AS varies
    FROM titled JOIN stored_users USING (user_id) GROUP BY title, gender HAVING n >= 5
)
SELECT title, m.n AS n_male, f.n AS n_female, m.mean AS male_avg, f.mean AS female_avg,
       CASE WHEN m.varies OR f.varies
            THEN (m.mean - f.mean) / sqrt(m.variance / m.n + f.variance / f.n) END AS t_score
FROM sides m JOIN sides f USING (title) WHERE m.gender = 'M' AND f.gender = 'F'
