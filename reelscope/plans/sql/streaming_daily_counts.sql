-- Final state of the daily stream counts: per UTC event day (NULL for untimed rows),
-- rows, non-null whole stars and their mean.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
)
SELECT day AS event_date, count(*) AS n_rows, count(stars) AS n_stars, avg(stars) AS avg_rating FROM r GROUP BY 1
