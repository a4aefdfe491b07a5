-- Trimmed titles held by two or more movie ids.
SELECT regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, count(DISTINCT movie_id) AS n_movies,
       list(DISTINCT movie_id ORDER BY movie_id) AS movie_ids
FROM movies GROUP BY 1 HAVING count(DISTINCT movie_id) >= 2
