SELECT *, n_negative >= 5 AND prior_rows > 0
              AND 2 * n_negative * prior_rows >= 3 * prior_negative * n_rows AS is_alert
FROM (
    SELECT *, (sum(n_rows) OVER so_far - n_rows)::BIGINT AS prior_rows,
           (sum(n_negative) OVER so_far - n_negative)::BIGINT AS prior_negative
    FROM (
        SELECT batch_no, aspect, count(*) AS n_rows,
               count(*) FILTER (sentiment = 'negative') AS n_negative
        FROM reviews WHERE aspect IS NOT NULL AND sentiment IS NOT NULL GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY aspect ORDER BY batch_no)
)
