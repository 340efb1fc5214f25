WITH lengths AS (
    SELECT r.aspect, r.sentiment, count(word) AS n, list(word) AS words
    FROM reviews r LEFT JOIN stored_words USING (line_no) GROUP BY line_no, r.aspect, r.sentiment
)
SELECT aspect, sentiment, count(*) AS n_rows, count(*) FILTER (n = 0) AS n_empty,
       sum(n)::BIGINT AS n_tokens, list_unique(flatten(list(words)))::BIGINT AS n_words,
       list_sort(list(n))[(50 * count(*) + 99) // 100] AS median_length,
       list_sort(list(n))[(95 * count(*) + 99) // 100] AS p95_length, max(n) AS max_length
FROM lengths GROUP BY aspect, sentiment
