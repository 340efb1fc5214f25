WITH likes AS (
    SELECT user_id, movie_id, count(DISTINCT user_id) OVER () AS n_baskets
    FROM pairs WHERE rating >= 4
),
twos AS (
    SELECT a.user_id, a.n_baskets, [a.movie_id, b.movie_id] AS items
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    QUALIFY count(*) OVER (PARTITION BY a.movie_id, b.movie_id) >= greatest(5, a.n_baskets / 1000)
),
frequent AS (
    SELECT items, n_baskets, count(*) AS n
    FROM (
        SELECT [movie_id] AS items, n_baskets FROM likes
        UNION ALL SELECT items, n_baskets FROM twos
        UNION ALL SELECT list_append(items, movie_id), n_baskets
        FROM twos JOIN likes USING (user_id, n_baskets) WHERE movie_id > items[2]
    )
    GROUP BY items, n_baskets HAVING n >= greatest(5, n_baskets / 1000)
),
rules AS (
    SELECT list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, n
    FROM (SELECT *, unnest(items) AS consequent FROM frequent)
)
SELECT antecedent, consequent, rules.n AS n_users, rules.n / a.n AS confidence,
       rules.n / a.n / (c.n / c.n_baskets) AS lift
FROM rules JOIN frequent a ON a.items = antecedent JOIN frequent c ON c.items = [consequent]
WHERE 5 * rules.n >= a.n
