-- Per genre: movies holding it, their ratings rows and mean whole stars.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), mg AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
)
SELECT mg.genre, count(DISTINCT mg.movie_id) AS n_movies, count(r.movie_id) AS n_rows, avg(r.stars) AS avg_rating
FROM mg LEFT JOIN r ON r.movie_id = mg.movie_id GROUP BY 1
