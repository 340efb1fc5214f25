SELECT line_no, id, review, category, aspect, sentiment, batch_no
FROM reviews ORDER BY line_no LIMIT 10
