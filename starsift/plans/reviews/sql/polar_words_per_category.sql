WITH counts AS (
    SELECT category, word, count(*) FILTER (sentiment = 'positive') AS a,
           count(*) FILTER (sentiment = 'negative') AS b
    FROM stored_words WHERE category IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT *, ln(((a + 1) * (sum(b) OVER side - b + 1)) / ((b + 1) * (sum(a) OVER side - a + 1)))
                  / sqrt(1 / (a + 1) + 1 / (b + 1)) AS z_score
    FROM counts WINDOW side AS (PARTITION BY category)
)
SELECT category, if(z_score > 0, 'positive', 'negative') AS polarity,
       (row_number() OVER strongest)::INTEGER AS rank_no,
       word, a AS n_positive, b AS n_negative, z_score
FROM scored WHERE a + b >= 5 AND (z_score > 0 AND a > 0 OR z_score < 0 AND b > 0)
WINDOW strongest AS (PARTITION BY category, z_score > 0 ORDER BY round(abs(z_score), 9) DESC, word)
QUALIFY rank_no <= 5
