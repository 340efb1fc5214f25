SELECT category, sentiment, (row_number() OVER by_count)::INTEGER AS rank_no, word, count(*) AS n
FROM delivered_words GROUP BY category, sentiment, word
WINDOW by_count AS (PARTITION BY category, sentiment ORDER BY count(*) DESC, word)
QUALIFY rank_no <= 5
