SELECT aspect, count(*) AS n FROM stored_words WHERE sentiment = 'negative' GROUP BY aspect
ORDER BY n DESC, aspect NULLS FIRST LIMIT 5
