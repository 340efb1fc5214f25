SELECT movie_id, title, items AS genres,
       try_cast(regexp_extract(title, '\(([0-9]{4})\)$', 1) AS INTEGER) AS release_year, n_lines
FROM delivered_movies LEFT JOIN genre_items USING (genres)
