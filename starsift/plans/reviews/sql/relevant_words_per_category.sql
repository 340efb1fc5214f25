WITH scored AS (
    SELECT category, word, count(*) AS n, doc_freq,
           count(*) * ln((SELECT count(DISTINCT line_no) FROM stored_words) / doc_freq) AS score
    FROM stored_words
    JOIN (SELECT word, count(DISTINCT line_no) AS doc_freq FROM stored_words GROUP BY word)
    USING (word)
    WHERE category IS NOT NULL GROUP BY category, word, doc_freq
)
SELECT category, (row_number() OVER best)::INTEGER AS rank_no, word, n, doc_freq, score
FROM scored WINDOW best AS (PARTITION BY category ORDER BY round(score, 6) DESC, word)
QUALIFY rank_no <= 5
