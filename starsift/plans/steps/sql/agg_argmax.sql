SELECT * FROM @filter_having WHERE avg_rating > 0 ORDER BY avg_rating DESC, title LIMIT 1
