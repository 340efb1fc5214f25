WITH remaining AS (
    SELECT *, lag(word) OVER (PARTITION BY line_no ORDER BY place) AS previous
    FROM stored_tokens ANTI JOIN (SELECT word FROM stopwords WHERE word <> 'zom') USING (word)
)
SELECT sentiment, word, count(*) FILTER (previous = 'zom') AS n_negated, count(*) AS n_total,
       n_negated / n_total AS negated_share
FROM remaining WHERE word <> 'zom' GROUP BY sentiment, word HAVING n_negated > 0
