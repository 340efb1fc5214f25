SELECT batch_no, title, n_new, (sum(n_new) OVER so_far)::BIGINT AS n_ratings,
       sum(total) OVER so_far / sum(n_new) OVER so_far AS avg_rating,
       sum(total) OVER earlier / sum(n_new) OVER earlier AS previous_avg
FROM (SELECT batch_no, title, count(*) AS n_new, sum(rating) AS total FROM titled GROUP BY ALL)
WINDOW so_far AS (PARTITION BY title ORDER BY batch_no),
       earlier AS (
           PARTITION BY title ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )
