WITH mentions AS (
    SELECT id, aspect, count(*) OVER (PARTITION BY aspect) AS n,
           count(*) FILTER (sentiment = 'positive') > 0 AS praised,
           count(*) FILTER (sentiment = 'negative') > 0 AS faulted
    FROM reviews WHERE id IS NOT NULL AND aspect IS NOT NULL GROUP BY id, aspect
)
SELECT a.aspect AS aspect_a, b.aspect AS aspect_b, count(*) AS n_both,
       count(*) * (SELECT count(DISTINCT id) FROM mentions) / (a.n * b.n) AS lift,
       count(*) FILTER (a.faulted AND b.faulted) AS n_both_negative,
       count(*) FILTER (a.praised AND b.faulted OR a.faulted AND b.praised) AS n_opposed
FROM mentions a JOIN mentions b ON a.id = b.id AND a.aspect < b.aspect
GROUP BY a.aspect, b.aspect, a.n, b.n
