SELECT batch_no, id, category, aspect,
       list_sort(list(DISTINCT lower(trim(sentiment, ' ')))) AS sentiments,
       count(*) AS n_rows, min(line_no) AS first_line_no
FROM reviews
WHERE id IS NOT NULL AND category IS NOT NULL AND aspect IS NOT NULL AND sentiment IS NOT NULL
GROUP BY ALL HAVING len(sentiments) > 1
