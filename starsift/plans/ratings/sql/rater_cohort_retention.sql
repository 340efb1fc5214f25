WITH members AS (
    SELECT user_id, date_trunc('month', min(day))::DATE AS cohort_month
    FROM timed WHERE user_id IS NOT NULL GROUP BY user_id
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since, cohort_size,
       count(DISTINCT user_id) AS n_active, count(*) AS n_ratings,
       n_active / cohort_size AS retained_share
FROM timed JOIN sized USING (user_id) GROUP BY cohort_month, months_since, cohort_size
