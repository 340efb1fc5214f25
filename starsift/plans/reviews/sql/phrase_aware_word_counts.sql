WITH parts AS (
    SELECT entry, len(items) AS size, unnest(items) AS word, generate_subscripts(items, 1) AS nth
    FROM (SELECT DISTINCT word AS entry, string_split(word, ' ') AS items FROM stopwords)
),
covered AS (
    SELECT DISTINCT line_no, place, true AS is_covered
    FROM stored_tokens JOIN parts USING (word)
    QUALIFY count(*) OVER (PARTITION BY line_no, entry, place - nth) = size
)
SELECT word, count(*) AS n_plain, count(*) - count(is_covered) AS n_kept
FROM stored_words LEFT JOIN covered USING (line_no, place) GROUP BY word
