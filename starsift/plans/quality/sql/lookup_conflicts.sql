WITH given (source_table, entity_id, column_name, line_no, value) AS (
    SELECT 'movies', movie_id, 'title', line_no, title FROM movies
    UNION ALL SELECT 'movies', movie_id, 'genres', line_no, genres FROM movies
    UNION ALL SELECT 'users', user_id, 'gender', line_no, gender FROM users
    UNION ALL SELECT 'users', user_id, 'age', line_no, age::VARCHAR FROM users
),
affected (source_table, entity_id, n) AS (
    SELECT 'movies', movie_id, count(*) FROM ratings GROUP BY movie_id
    UNION ALL SELECT 'users', user_id, count(*) FROM ratings GROUP BY user_id
)
SELECT source_table, entity_id, column_name, count(DISTINCT value) AS n_values,
       arg_min(value, line_no) AS earliest_value, arg_max(value, line_no) AS winning_value,
       coalesce(max(n), 0) AS n_ratings
FROM given LEFT JOIN affected USING (source_table, entity_id)
WHERE entity_id IS NOT NULL GROUP BY ALL HAVING n_values > 1
