SELECT word, coalesce(n, 0) AS n
FROM stopwords LEFT JOIN (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(lower(review), '[a-zÀ-ỹ]+')) AS word FROM parsed_reviews)
    GROUP BY word
) USING (word)
WHERE word <> ''
