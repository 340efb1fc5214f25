SELECT category, word, count(*) AS n FROM stored_words GROUP BY category, word
