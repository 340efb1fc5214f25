SELECT aspect, count(id) AS n FROM reviews GROUP BY aspect
