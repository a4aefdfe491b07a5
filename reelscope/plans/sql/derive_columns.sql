-- Ratings with whole stars and UTC day, year, month and season.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
)
SELECT user_id, movie_id, rating, ts, stars, day AS event_date, CAST(year(day) AS INTEGER) AS year,
       CAST(month(day) AS INTEGER) AS month, CASE WHEN month(day) IN (3, 4, 5) THEN 'spring' WHEN month(day) IN (6, 7, 8) THEN 'summer' WHEN month(day) IN (9, 10, 11) THEN 'fall' ELSE 'winter' END AS season
FROM r
