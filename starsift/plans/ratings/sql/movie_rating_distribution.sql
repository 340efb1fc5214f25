SELECT * EXCLUDE (given),
       list_transform(
           range(1, 11), lambda halves: len(list_filter(given, lambda stars: stars = halves / 2))
       ) AS star_counts,
       (n_ratings - list_sum(star_counts))::BIGINT AS n_off_scale
FROM (
    SELECT title, count(*) AS n_ratings, avg(rating) AS avg_rating,
           stddev_samp(rating) AS sd_rating, quantile_cont(rating, 0.25) AS q1_rating,
           quantile_cont(rating, 0.5) AS median_rating, quantile_cont(rating, 0.75) AS q3_rating,
           list(rating) AS given
    FROM titled GROUP BY title
)
