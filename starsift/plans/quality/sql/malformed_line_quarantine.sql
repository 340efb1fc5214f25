WITH checked AS (
    SELECT 'rating_lines' AS source_table, line_no, raw_line, rating IS NULL AS bad_number
    FROM rating_lines LEFT JOIN parsed_ratings USING (line_no)
    UNION ALL SELECT 'movie_lines', line_no, raw_line, false FROM movie_lines
    UNION ALL SELECT 'user_lines', line_no, raw_line, age IS NULL
    FROM user_lines LEFT JOIN parsed_users USING (line_no)
    UNION ALL SELECT 'review_lines', line_no, raw_line, id IS NULL
    FROM review_lines LEFT JOIN parsed_reviews USING (line_no)
),
judged AS (
    SELECT *, source_table = 'review_lines' AS is_review,
           len(string_split(raw_line, if(is_review, ';', ', '))) AS n_fields,
           CASE WHEN NOT regexp_matches(raw_line, '[^\x00-\x20]') THEN 'blank'
                WHEN n_fields < if(is_review, 5, 3) THEN 'too_few_fields'
                WHEN is_review AND n_fields > 5 THEN 'too_many_fields'
                WHEN bad_number THEN 'bad_number' END AS reason
    FROM checked
)
SELECT source_table, line_no, raw_line, reason,
       reason = 'bad_number' AND NOT is_review AS stops_strict_run
FROM judged WHERE reason IS NOT NULL
