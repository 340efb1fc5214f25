SELECT word, n FROM @agg_count ORDER BY n DESC, word
