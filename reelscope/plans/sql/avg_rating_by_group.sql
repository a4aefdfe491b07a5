-- Mean whole stars per (UTC year, movie id).
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
)
SELECT CAST(year(day) AS INTEGER) AS year, movie_id, avg(stars) AS avg_rating FROM r GROUP BY 1, 2
