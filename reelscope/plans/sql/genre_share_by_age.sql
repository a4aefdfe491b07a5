-- Per (age, genre): ratings of known users on known movies with genres, and the share of the age.
WITH j AS (
    SELECT u.age, m.movie_id, m.genres FROM ratings r JOIN users u ON u.user_id = r.user_id
    JOIN movies m ON m.movie_id = r.movie_id WHERE m.genres IS NOT NULL
), tot AS (SELECT age, count(*) AS age_rows FROM j GROUP BY 1),
mg AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
c AS (SELECT j.age, mg.genre, count(*) AS n_rows FROM j JOIN mg ON mg.movie_id = j.movie_id GROUP BY 1, 2)
SELECT c.age, c.genre, c.n_rows, CAST(c.n_rows AS DOUBLE) / tot.age_rows AS share
FROM c JOIN tot ON c.age IS NOT DISTINCT FROM tot.age
