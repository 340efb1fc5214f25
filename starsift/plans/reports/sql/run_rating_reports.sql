SELECT report, row_number() OVER (PARTITION BY report ORDER BY part, item) AS line_pos, report_line
FROM (
    SELECT 'movie_rating_report' AS report, 1 AS part, title AS item, report_line
    FROM @movie_rating_report
    UNION ALL SELECT 'movie_rating_report', 2, title, report_line FROM @top_rated_movie
    UNION ALL SELECT 'genre_rating_report', 1, genre, report_line FROM @genre_rating_report
    UNION ALL SELECT 'gender_rating_report', 1, title, report_line FROM @gender_rating_report
    UNION ALL SELECT 'age_group_rating_report', 1, title, report_line FROM @age_group_rating_report
)
