SELECT sentiment, category, word, count(*) AS n
FROM delivered_words WHERE sentiment IN ('positive', 'negative') GROUP BY sentiment, category, word
QUALIFY row_number() OVER (PARTITION BY sentiment, category ORDER BY n DESC, word) <= 5
