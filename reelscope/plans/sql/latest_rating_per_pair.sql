-- One row per (user_id, movie_id): greatest ts (NULL loses), then received_at, then rating text.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), k AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY ts DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST) AS rn,
              count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions
    FROM r
)
SELECT user_id, movie_id, rating, stars, ts, received_at, n_versions FROM k WHERE rn = 1
