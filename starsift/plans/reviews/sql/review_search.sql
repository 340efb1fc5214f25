WITH latest AS (
    SELECT max(line_no) AS line_no FROM reviews
    WHERE id IS NOT NULL AND review IS NOT NULL GROUP BY id
),
postings AS (
    SELECT id, word, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS size,
           count(*) OVER (PARTITION BY word) AS df
    FROM stored_words SEMI JOIN latest USING (line_no) GROUP BY id, word
),
weights AS (
    SELECT id, word, ln(1 + (n - df + 0.5) / (df + 0.5))
                         * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size * n / total)) AS weight
    FROM (SELECT *, count(DISTINCT id) OVER () AS n, sum(tf) OVER () AS total FROM postings)
),
terms AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS word
    FROM (VALUES ('mlek'), ('mlek tlin'), ('zom vlat krun')) searches (search_text)
)
SELECT search_text, (row_number() OVER best)::INTEGER AS rank_no, id, sum(weight) AS score
FROM weights JOIN terms USING (word) GROUP BY search_text, id
WINDOW best AS (PARTITION BY search_text ORDER BY round(sum(weight), 9) DESC, id)
QUALIFY rank_no <= 20
