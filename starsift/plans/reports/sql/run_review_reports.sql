SELECT report, concat(item, chr(9), n) AS report_line FROM @review_statistics
UNION ALL
SELECT sentiment || '_by_aspect', concat(aspect, chr(9), n) FROM @top_aspects_by_sentiment
UNION ALL
SELECT sentiment || '_words', concat(category, chr(9), word, chr(9), n) FROM @top_words_by_sentiment
UNION ALL
SELECT 'top5_words', concat(category, chr(9), word, chr(9), n) FROM @top_category_words
