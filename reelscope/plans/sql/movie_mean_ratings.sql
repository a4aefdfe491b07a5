-- Mean whole-star rating and counts of every movie, plus one pooled unknown-id group.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), g AS (
    SELECT m.movie_id, m.title, count(r.movie_id) AS n_rows, count(r.stars) AS n_stars, sum(r.stars) AS s
    FROM movies m FULL OUTER JOIN r ON m.movie_id = r.movie_id
    GROUP BY m.movie_id, m.title
)
SELECT movie_id, title, n_rows, n_stars, CASE WHEN n_stars > 0 THEN CAST(s AS DOUBLE) / n_stars END AS avg_rating
FROM g
