-- Per UTC year with ratings, the ten best movies by mean whole-star rating.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), g AS (
    SELECT CAST(year(r.day) AS INTEGER) AS year, m.movie_id, m.title, sum(r.stars) AS s, count(r.stars) AS c
    FROM r LEFT JOIN movies m ON m.movie_id = r.movie_id
    WHERE r.ts IS NOT NULL
    GROUP BY 1, 2, 3
), a AS (SELECT year, movie_id, title, CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c END AS avg_rating FROM g),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST, title ASC NULLS LAST) AS INTEGER) AS rank FROM a)
SELECT year, rank, movie_id, title, avg_rating FROM k WHERE rank <= 10
