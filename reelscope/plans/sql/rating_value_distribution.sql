-- Rows per (UTC year, whole-star value) with the share of the year; junk is a NULL value.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), g AS (
    SELECT CAST(year(day) AS INTEGER) AS year, stars, count(*) AS n_rows FROM r GROUP BY 1, 2
)
SELECT year, stars, n_rows, CAST(n_rows AS DOUBLE) / sum(n_rows) OVER (PARTITION BY year) AS share FROM g
