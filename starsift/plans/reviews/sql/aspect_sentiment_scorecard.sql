WITH graded AS (
    SELECT 'both' AS grain, category, aspect, id, sentiment FROM reviews
    UNION ALL SELECT 'category', category, NULL, id, sentiment FROM reviews
    UNION ALL SELECT 'aspect', NULL, aspect, id, sentiment FROM reviews
    UNION ALL SELECT 'total', NULL, NULL, id, sentiment FROM reviews
)
SELECT grain, category, aspect, count(*) AS n_rows, count(DISTINCT id) AS n_reviews,
       count(DISTINCT id) FILTER (sentiment = 'positive') AS n_positive,
       count(DISTINCT id) FILTER (sentiment = 'negative') AS n_negative,
       n_positive + n_negative
           - count(DISTINCT id) FILTER (sentiment IN ('positive', 'negative')) AS n_mixed,
       (n_positive - n_negative) / nullif(n_reviews, 0) AS net_score
FROM graded GROUP BY grain, category, aspect
