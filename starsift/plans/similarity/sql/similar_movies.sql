WITH scaled AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS norm
    FROM pairs WHERE rating > 0
),
compared AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common,
           sum(a.rating * b.rating) / (max(a.norm) * max(b.norm)) AS cosine
    FROM scaled a JOIN scaled b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING n_common >= 5
)
SELECT movie_id, (row_number() OVER nearest)::INTEGER AS rank_no, similar_movie_id, n_common, cosine
FROM compared
WINDOW nearest AS (PARTITION BY movie_id ORDER BY round(cosine, 9) DESC, similar_movie_id)
QUALIFY rank_no <= 5
