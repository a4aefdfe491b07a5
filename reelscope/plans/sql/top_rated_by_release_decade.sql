-- Per release decade (from a trailing '(yyyy)' in the trimmed title), the ten best movies.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), mv AS (
    SELECT movie_id, title, regexp_replace(title, '^\s+|\s+$', '', 'g') AS tt FROM movies
), dm AS (
    SELECT movie_id, title, CAST(regexp_extract(tt, '\(([0-9]{4})\)$', 1) AS INTEGER) AS ry FROM mv
    WHERE regexp_matches(tt, '\([0-9]{4}\)$')
), mm AS (
    SELECT dm.movie_id, dm.title, CAST(floor(dm.ry / 10) * 10 AS INTEGER) AS decade,
           CASE WHEN count(r.stars) > 0 THEN CAST(sum(r.stars) AS DOUBLE) / count(r.stars) END AS avg_rating
    FROM dm LEFT JOIN r ON dm.movie_id = r.movie_id
    GROUP BY 1, 2, 3
), k AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY avg_rating DESC NULLS LAST, movie_id) AS INTEGER) AS rank FROM mm)
SELECT decade, rank, movie_id, title, avg_rating FROM k WHERE rank <= 10
