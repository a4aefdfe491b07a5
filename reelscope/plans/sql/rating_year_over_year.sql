-- Each movie's mean per UTC year next to its mean in the previous year it was rated.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), g AS (
    SELECT movie_id, CAST(year(day) AS INTEGER) AS year, count(*) AS n_rows, avg(stars) AS avg_rating
    FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
), w AS (
    SELECT *, lag(year) OVER (PARTITION BY movie_id ORDER BY year) AS prev_year,
              lag(avg_rating) OVER (PARTITION BY movie_id ORDER BY year) AS prev_avg
    FROM g
)
SELECT movie_id, year, n_rows, avg_rating, prev_year, prev_avg, avg_rating - prev_avg AS change FROM w
