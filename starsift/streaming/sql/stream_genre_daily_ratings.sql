WITH batches AS (
    SELECT batch_no, coalesce(max(max(ts)) OVER (
        ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) - 604800 AS cutoff
    FROM timed GROUP BY batch_no
)
SELECT genre, day AS rating_day, count(*) FILTER (ts >= cutoff) AS n_ratings,
       avg(rating) FILTER (ts >= cutoff) AS avg_rating, count(*) FILTER (ts < cutoff) AS n_late
FROM timed JOIN batches USING (batch_no) JOIN movie_genres USING (movie_id) GROUP BY ALL
