-- Pairs with two or more distinct times, first and last whole-star value (largest at a tie).
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), pt AS (
    SELECT user_id, movie_id, ts, max(stars) AS stars FROM r WHERE ts IS NOT NULL AND stars IS NOT NULL GROUP BY 1, 2, 3
), pp AS (
    SELECT user_id, movie_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_versions,
           arg_min(stars, ts) AS first_stars, arg_max(stars, ts) AS last_stars
    FROM pt GROUP BY 1, 2
)
SELECT user_id, movie_id, first_ts, last_ts, first_stars, last_stars, last_stars - first_stars AS change, n_versions
FROM pp WHERE n_versions >= 2
