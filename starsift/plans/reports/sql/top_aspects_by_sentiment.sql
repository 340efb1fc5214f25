SELECT sentiment, aspect, count(*) AS n
FROM delivered_words WHERE sentiment IN ('positive', 'negative') GROUP BY sentiment, aspect
QUALIFY row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, aspect NULLS FIRST) <= 5
