-- Highest mean whole-star rating among winter ratings (months 12, 1, 2 or no
-- time at all), pooled across years, k = 10. Movies with no ratings at all
-- are winter groups with a NULL mean.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
           month(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS mon
    FROM t
), s AS (
    SELECT * FROM r
    WHERE NOT coalesce(mon IN (3, 4, 5, 6, 7, 8, 9, 10, 11), false)
), g AS (
    SELECT m.movie_id, m.title, sum(s.stars) AS s, count(s.stars) AS c
    FROM s LEFT JOIN movies m ON m.movie_id = s.movie_id
    GROUP BY m.movie_id, m.title
    UNION ALL
    SELECT movie_id, title, NULL, 0
    FROM movies m WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.movie_id = m.movie_id)
), a AS (
    SELECT movie_id, title, CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c END AS avg_rating FROM g
)
SELECT 'winter' AS season,
       CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST,
                                        title ASC NULLS LAST) AS INTEGER) AS rank,
       movie_id, title, avg_rating
FROM a
ORDER BY rank
LIMIT 10
