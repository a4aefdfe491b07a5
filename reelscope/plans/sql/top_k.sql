-- Ten movie groups (unknown ids pooled) with the most ratings rows.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), g AS (
    SELECT m.movie_id, m.title, count(r.movie_id) AS n_rows
    FROM movies m FULL OUTER JOIN r ON m.movie_id = r.movie_id GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, movie_id ASC NULLS LAST) AS INTEGER) AS rank, movie_id, title, n_rows
FROM g ORDER BY rank LIMIT 10
