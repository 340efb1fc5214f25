WITH cells AS (
    SELECT word, label, value, count(*) AS n
    FROM (
        SELECT word, unnest([1, 2, 3]) AS label, unnest([category, aspect, sentiment]) AS value
        FROM stored_words
    )
    GROUP BY ALL
),
shares AS (
    SELECT word, label, (sum(n) OVER (PARTITION BY word, label))::BIGINT AS n_word, n / n_word AS p,
           sum(n) OVER (PARTITION BY label, value) / sum(n) OVER (PARTITION BY label) AS q
    FROM cells
)
SELECT word, n_word AS n, max(per_label) AS divergence
FROM (SELECT word, n_word, sum(p * ln(p / q)) AS per_label FROM shares GROUP BY word, n_word, label)
GROUP BY word, n_word HAVING 500 * n >= (SELECT count(*) FROM stored_words) AND divergence <= 0.05
