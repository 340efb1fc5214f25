WITH likes AS (SELECT user_id, movie_id AS liked FROM pairs WHERE rating >= 4),
neighbours AS (
    SELECT a.liked, b.liked AS movie_id, count(*) AS strength
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.liked <> b.liked
    GROUP BY a.liked, b.liked HAVING strength >= 5
    QUALIFY row_number() OVER (PARTITION BY a.liked ORDER BY strength DESC, b.liked) <= 20
),
candidates AS (
    SELECT user_id, movie_id, sum(strength)::BIGINT AS score,
           first(liked ORDER BY strength DESC, liked) AS because_movie_id
    FROM likes JOIN neighbours USING (liked) ANTI JOIN pairs USING (user_id, movie_id) GROUP BY ALL
)
SELECT user_id, (row_number() OVER best)::INTEGER AS rank_no, movie_id, score, because_movie_id
FROM candidates WINDOW best AS (PARTITION BY user_id ORDER BY score DESC, movie_id)
QUALIFY rank_no <= 5
