-- All-time ranking keeping half stars (3.5 stays 3.5), k = 10.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(txt AS DOUBLE) END AS stars
    FROM t
), g AS (
    SELECT m.movie_id, m.title, sum(r.stars) AS s, count(r.stars) AS c
    FROM movies m FULL OUTER JOIN r ON m.movie_id = r.movie_id
    GROUP BY m.movie_id, m.title
), a AS (SELECT movie_id, title, CASE WHEN c > 0 THEN s / c END AS avg_rating FROM g)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST, title ASC NULLS LAST) AS INTEGER) AS rank, movie_id, title, avg_rating
FROM a ORDER BY rank LIMIT 10
