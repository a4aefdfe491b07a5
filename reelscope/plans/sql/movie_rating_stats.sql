-- Per rated movie id: counts, mean, min, max, sample deviation of whole stars, first/last UTC day.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
)
SELECT movie_id, count(*) AS n_rows, count(stars) AS n_stars, avg(stars) AS avg_rating, min(stars) AS min_stars,
       max(stars) AS max_stars, stddev_samp(stars) AS stddev_stars, min(day) AS first_date, max(day) AS last_date
FROM r GROUP BY 1
