SELECT category, count(id) AS n FROM reviews GROUP BY category
