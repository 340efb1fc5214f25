WITH singles AS (SELECT word, count(*) AS n FROM stored_words GROUP BY word)
SELECT a.word AS first_word, b.word AS second_word, count(*) AS n_pair,
       x.n AS n_first, y.n AS n_second, 2 * count(*) / (x.n + y.n) AS dice
FROM stored_tokens a
JOIN stored_tokens b ON b.line_no = a.line_no AND b.place = a.place + 1
JOIN singles x ON x.word = a.word
JOIN singles y ON y.word = b.word
GROUP BY a.word, b.word, x.n, y.n HAVING n_pair >= 5 AND dice >= 0.25
