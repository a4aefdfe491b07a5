-- Ratings of the same movie, and of the same user, in earlier seconds.
WITH t AS (
    SELECT user_id, movie_id, ts, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings WHERE ts IS NOT NULL
), r AS (
    SELECT user_id, movie_id, ts,
           CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars
    FROM t
)
SELECT user_id, movie_id, ts, stars, count(*) OVER m AS movie_n_before, avg(stars) OVER m AS movie_avg_before,
       count(*) OVER u AS user_n_before, avg(stars) OVER u AS user_avg_before
FROM r
WINDOW m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
