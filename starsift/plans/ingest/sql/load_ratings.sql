SELECT file_name, user_id, movie_id, rating, ts
FROM parsed_ratings JOIN rating_lines USING (line_no) WHERE rating IS NOT NULL
