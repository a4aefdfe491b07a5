-- Highest mean whole-star rating among ratings made in UTC year 2000, k = 10.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
           CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS yr
    FROM t
), g AS (
    SELECT m.movie_id, m.title, sum(r.stars) AS s, count(r.stars) AS c
    FROM r LEFT JOIN movies m ON m.movie_id = r.movie_id
    WHERE r.yr = 2000
    GROUP BY m.movie_id, m.title
), a AS (
    SELECT movie_id, title, CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c END AS avg_rating FROM g
)
SELECT 2000 AS year,
       CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST,
                                        title ASC NULLS LAST) AS INTEGER) AS rank,
       movie_id, title, avg_rating
FROM a
ORDER BY rank
LIMIT 10
