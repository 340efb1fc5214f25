SELECT 'frequent_words' AS report, word AS item, count(*) AS n
FROM delivered_words GROUP BY word HAVING n > 500
UNION ALL SELECT 'category_count', category, count(id) FROM parsed_reviews GROUP BY category
UNION ALL SELECT 'aspect_count', aspect, count(id) FROM parsed_reviews GROUP BY aspect
