SELECT word, count(*) AS n FROM stored_words GROUP BY word HAVING n > 500
