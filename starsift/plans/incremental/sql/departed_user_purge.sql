WITH departed AS (
  SELECT user_id FROM users
  EXCEPT
  SELECT TRY_CAST(regexp_extract(raw_line, '^[\x00-\x20]*([+-]?[0-9]+)', 1) AS BIGINT) FROM user_lines)
SELECT user_id, movie_id, rating, ts, batch_no FROM ratings ANTI JOIN departed USING (user_id)
