SELECT category, word, count(*) AS n FROM delivered_words GROUP BY category, word
QUALIFY row_number() OVER (PARTITION BY category ORDER BY n DESC, word) <= 5
