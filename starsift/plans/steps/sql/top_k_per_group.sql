SELECT category, word, n FROM @agg_count_composite
QUALIFY row_number() OVER (PARTITION BY category ORDER BY n DESC, word) <= 5
