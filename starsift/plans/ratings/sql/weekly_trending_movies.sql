WITH weeks AS (
    SELECT title, date_trunc('week', day)::DATE AS week_start, count(*) AS n, avg(rating) AS mean
    FROM timed JOIN stored_movies USING (movie_id) WHERE title IS NOT NULL GROUP BY ALL
)
SELECT w.week_start, (row_number() OVER by_rise)::INTEGER AS rank_no, w.title,
       w.n AS n_ratings, coalesce(p.n, 0) AS n_previous, w.mean AS avg_rating
FROM weeks w LEFT JOIN weeks p ON p.title = w.title AND p.week_start = w.week_start - 7
WHERE w.n > coalesce(p.n, 0)
WINDOW by_rise AS (PARTITION BY w.week_start ORDER BY w.n - coalesce(p.n, 0) DESC, w.title)
QUALIFY rank_no <= 5
