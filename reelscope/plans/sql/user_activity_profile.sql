-- Per rater id in the feed: rows, distinct movies, mean whole stars, first/last day, known flag.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
)
SELECT r.user_id, count(*) AS n_rows, count(DISTINCT r.movie_id) AS n_movies, avg(r.stars) AS avg_rating,
       min(r.day) AS first_date, max(r.day) AS last_date,
       bool_or(EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)) AS known
FROM r GROUP BY 1
