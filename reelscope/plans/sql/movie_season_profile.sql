-- Per rated movie id, rows per season (NULL time is winter) and the winter share.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), s AS (
    SELECT movie_id, CASE WHEN month(day) IN (3, 4, 5) THEN 'spring' WHEN month(day) IN (6, 7, 8) THEN 'summer'
                          WHEN month(day) IN (9, 10, 11) THEN 'fall' ELSE 'winter' END AS season
    FROM r
)
SELECT movie_id, count(*) AS n_rows, count(*) FILTER (WHERE season = 'spring') AS n_spring,
       count(*) FILTER (WHERE season = 'summer') AS n_summer, count(*) FILTER (WHERE season = 'fall') AS n_fall,
       count(*) FILTER (WHERE season = 'winter') AS n_winter,
       CAST(count(*) FILTER (WHERE season = 'winter') AS DOUBLE) / count(*) AS winter_share
FROM s GROUP BY 1
