-- Raters by UTC year of first rating, and how many of them rate in each later year.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), uy AS (
    SELECT DISTINCT user_id, CAST(year(day) AS INTEGER) AS year FROM r WHERE ts IS NOT NULL
), c AS (SELECT user_id, min(year) AS cohort FROM uy GROUP BY 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT c.cohort, uy.year, count(*) AS n_active FROM uy JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort, g.year, g.n_active, sz.cohort_size, CAST(g.n_active AS DOUBLE) / sz.cohort_size AS active_share
FROM g JOIN sz USING (cohort)
