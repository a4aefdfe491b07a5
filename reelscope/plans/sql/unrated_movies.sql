-- Catalog movies no ratings row refers to.
SELECT movie_id, title, genres FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
