SELECT coalesce(d.movie_id, s.movie_id::VARCHAR) AS movie_id,
       coalesce(d.title, s.title) AS title, coalesce(d.genres, s.genres) AS genres,
       CASE WHEN s.movie_id IS NULL THEN 'inserted'
            WHEN d.movie_id IS NULL THEN 'absent'
            WHEN d.title IS DISTINCT FROM s.title
              OR coalesce(d.genres, s.genres) IS DISTINCT FROM s.genres THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored_movies s FULL JOIN delivered_movies d ON d.movie_id = s.movie_id::VARCHAR
