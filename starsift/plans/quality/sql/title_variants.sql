WITH spellings AS (
    SELECT title, count(rating) AS n_ratings,
           trim(regexp_replace(lower(nfc_normalize(title)), '[\pP\pZ\p{Cc}]+', ' ', 'g')) AS bare
    FROM stored_movies LEFT JOIN counted USING (movie_id)
    WHERE regexp_matches(regexp_replace(title, '\(\d{4}\)[\pP\pZ\p{Cc}]*$', ''), '[^\pP\pZ\p{Cc}]')
    GROUP BY title
)
SELECT title, n_ratings, first(title) OVER (alike ORDER BY n_ratings DESC, title) AS main_title
FROM spellings WINDOW alike AS (PARTITION BY bare) QUALIFY count(*) OVER alike > 1
