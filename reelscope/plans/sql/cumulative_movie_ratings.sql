-- Per movie and UTC month: rows that month and the running total.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), g AS (
    SELECT movie_id, CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS n_rows
    FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT movie_id, month_start, n_rows,
       CAST(sum(n_rows) OVER (PARTITION BY movie_id ORDER BY month_start) AS BIGINT) AS cumulative_rows
FROM g
