SELECT word, times_listed, regexp_extract_all(lower(word), '[a-zÀ-ỹ]+') = [word] AS can_match,
       count(line_no) AS n_removed, count(DISTINCT line_no) AS n_rows
FROM (SELECT word, count(*) AS times_listed FROM stopwords WHERE word IS NOT NULL GROUP BY word)
LEFT JOIN stored_tokens USING (word)
GROUP BY word, times_listed
