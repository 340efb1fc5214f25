-- The views that the SQL definitions of the queries share.
WITH
comma_fields AS (
    SELECT source, line_no, list_transform(
        CASE WHEN len(parts) <= n THEN parts
             ELSE parts[:n - 1] || [array_to_string(parts[n:], ', ')] END,
        lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    ) AS f
    FROM (
        SELECT 'rating' AS source, 4 AS n, line_no, string_split(raw_line, ', ') AS parts
        FROM rating_lines
        UNION ALL SELECT 'movie', 3, line_no, string_split(raw_line, ', ') FROM movie_lines
        UNION ALL SELECT 'user', 5, line_no, string_split(raw_line, ', ') FROM user_lines
    )
),
parsed_ratings AS (
    SELECT line_no, f[1] AS user_id, f[2] AS movie_id,
           if(f[3] SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(f[3] AS DOUBLE), NULL) AS rating,
           if(f[4] SIMILAR TO '[+-]?[0-9]+', try_cast(f[4] AS BIGINT), NULL) AS ts,
           len(f) AS n_fields
    FROM comma_fields WHERE source = 'rating'
),
parsed_movies AS (
    SELECT line_no, f[1] AS movie_id, f[2] AS title, f[3] AS genres
    FROM comma_fields WHERE source = 'movie' AND len(f) >= 2
),
parsed_users AS (
    SELECT line_no, f[1] AS user_id, f[2] AS gender,
           if(f[3] SIMILAR TO '[+-]?[0-9]+', try_cast(f[3] AS INTEGER), NULL) AS age,
           f[4] AS occupation, f[5] AS zip_code
    FROM comma_fields WHERE source = 'user' AND len(f) >= 2
),
parsed_reviews AS (
    SELECT line_no, if(f[1] SIMILAR TO '[+-]?[0-9]+', try_cast(f[1] AS BIGINT), NULL) AS id,
           nullif(f[2], '') AS review, nullif(f[3], '') AS category, nullif(f[4], '') AS aspect,
           nullif(f[5], '') AS sentiment, len(f)::INTEGER AS n_fields
    FROM (SELECT *, string_split(raw_line, ';') AS f FROM review_lines)
    WHERE regexp_matches(raw_line, '[^\x00-\x20]')
),
age_bands (age_band, lowest, highest) AS (
    VALUES ('0-18', -2147483648, 18), ('18-35', 19, 35), ('35-50', 36, 50), ('50+', 51, 2147483647)
),
delivered_movies AS (
    SELECT movie_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres,
           count(*) AS n_lines
    FROM parsed_movies GROUP BY movie_id
),
delivered_users AS (
    SELECT user_id, gender, age, age_band, occupation, zip_code
    FROM (
        SELECT user_id, arg_max(gender, line_no) AS gender, arg_max(age, line_no) AS age,
               arg_max(occupation, line_no) AS occupation, arg_max(zip_code, line_no) AS zip_code
        FROM parsed_users GROUP BY user_id
    ) LEFT JOIN age_bands ON age BETWEEN lowest AND highest
),
delivered_ratings AS (
    SELECT * FROM parsed_ratings JOIN delivered_movies USING (movie_id) WHERE rating IS NOT NULL
),
delivered_words AS (
    SELECT * FROM (
        SELECT unnest(regexp_extract_all(lower(review), '[a-zÀ-ỹ]+')) AS word,
               replace(category, chr(9), ' ') AS category, replace(aspect, chr(9), ' ') AS aspect,
               replace(sentiment, chr(9), ' ') AS sentiment
        FROM parsed_reviews
    ) ANTI JOIN stopwords USING (word)
),
stored_movies AS (
    SELECT movie_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres
    FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id
),
stored_users AS (
    SELECT user_id, age, age_band, occupation, zip_code,
           CASE WHEN upper(given) IN ('M', 'F') THEN upper(given)
                WHEN given IS NOT NULL THEN 'other' END AS gender
    FROM (
        SELECT user_id, arg_max(gender, line_no) AS given, arg_max(age, line_no) AS age,
               arg_max(occupation, line_no) AS occupation, arg_max(zip_code, line_no) AS zip_code
        FROM users WHERE user_id IS NOT NULL GROUP BY user_id
    ) LEFT JOIN age_bands ON age BETWEEN lowest AND highest
),
-- Genre fields as the reports split them.
genre_items AS (
    SELECT genres, if(genres SIMILAR TO '\|+', [], list_transform(
        string_split(rtrim(genres, '|'), '|'),
        lambda item: regexp_replace(item, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    )) AS items
    FROM (SELECT genres FROM delivered_movies UNION SELECT genres FROM stored_movies)
),
-- Genres as the analyses count them.
movie_genres AS (
    SELECT DISTINCT movie_id, trim(item, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS item FROM stored_movies)
    WHERE trim(item, ' ') <> ''
),
counted AS (SELECT * FROM ratings WHERE isfinite(rating)),
titled AS (SELECT * FROM counted JOIN stored_movies USING (movie_id) WHERE title IS NOT NULL),
timed AS (
    SELECT *, DATE '1970-01-01' + (least(greatest(ts, 0), 4000000000) // 86400)::INTEGER AS day
    FROM counted WHERE ts BETWEEN 1 AND 4000000000
),
pairs AS (
    SELECT user_id, movie_id, avg(rating) AS rating
    FROM counted WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL
),
stored_tokens AS (
    SELECT line_no, id, category, aspect, sentiment, batch_no,
           unnest(items) AS word, generate_subscripts(items, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(review), '[a-zÀ-ỹ]+') AS items FROM reviews)
),
stored_words AS (SELECT * FROM stored_tokens ANTI JOIN stopwords USING (word))
