SELECT word, n FROM @agg_count
