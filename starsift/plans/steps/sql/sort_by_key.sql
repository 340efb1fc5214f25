SELECT title, row_number() OVER (ORDER BY title) AS line_pos FROM titled GROUP BY title
