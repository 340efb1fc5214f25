SELECT id,
       nullif(regexp_replace(review, '[;\r\n]', ' ', 'g'), '') AS review,
       nullif(regexp_replace(category, '[;\r\n]', ' ', 'g'), '') AS category,
       nullif(regexp_replace(aspect, '[;\r\n]', ' ', 'g'), '') AS aspect,
       nullif(regexp_replace(sentiment, '[;\r\n]', ' ', 'g'), '') AS sentiment
FROM reviews
