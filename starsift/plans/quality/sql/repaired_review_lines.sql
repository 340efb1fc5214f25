SELECT line_no, id, array_to_string(f[2:-4], ';') AS review,
       f[-3] AS category, f[-2] AS aspect, f[-1] AS sentiment
FROM (SELECT line_no, string_split(raw_line, ';') AS f FROM review_lines)
JOIN (SELECT line_no, id FROM parsed_reviews WHERE n_fields > 5) USING (line_no)
WHERE EXISTS (
    FROM parsed_reviews p
    WHERE p.n_fields = 5 AND p.category = f[-3] AND p.aspect = f[-2] AND p.sentiment = f[-1]
)
