SELECT word, category, aspect, sentiment, count(*) AS n FROM delivered_words GROUP BY ALL
