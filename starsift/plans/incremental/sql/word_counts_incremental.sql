SELECT category, sentiment, word, count(*) AS n
FROM stored_words SEMI JOIN (
    SELECT line_no FROM reviews
    QUALIFY id IS NULL OR batch_no = max(batch_no) OVER (PARTITION BY id)
) USING (line_no)
GROUP BY ALL
