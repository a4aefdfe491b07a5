-- Rows per (UTC year, age, gender) and each group's share of its year.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), g AS (
    SELECT CAST(year(r.day) AS INTEGER) AS year, u.age, u.gender, count(*) AS n_rows
    FROM r LEFT JOIN users u ON u.user_id = r.user_id
    WHERE r.ts IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT year, age, gender, n_rows, CAST(n_rows AS DOUBLE) / sum(n_rows) OVER (PARTITION BY year) AS share FROM g
