-- Per UTC year: valid unsigned star texts, those with fraction exactly .5, and the share.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), v AS (
    SELECT CAST(year(day) AS INTEGER) AS year, coalesce(regexp_full_match(txt, '[0-9]+(\.[0-9]+)?'), false) AS valid,
           coalesce(regexp_full_match(txt, '[0-9]+\.50*'), false) AS half
    FROM r
)
SELECT year, count(*) FILTER (WHERE valid) AS n_valid, count(*) FILTER (WHERE half) AS n_half,
       CASE WHEN count(*) FILTER (WHERE valid) > 0
            THEN CAST(count(*) FILTER (WHERE half) AS DOUBLE) / count(*) FILTER (WHERE valid) END AS half_share
FROM v GROUP BY 1
