-- Per normalized tag: its movies and the mean whole stars of their ratings.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), nt AS (
    SELECT * FROM (
        SELECT user_id, movie_id, ts,
               NULLIF(lower(regexp_replace(nfc_normalize(tag), '^\s+|\s+$', '', 'g')), '') AS tag
        FROM tags
    ) WHERE tag IS NOT NULL
), tm AS (SELECT DISTINCT tag, movie_id FROM nt)
SELECT tm.tag, count(DISTINCT tm.movie_id) AS n_movies, count(r.movie_id) AS n_rows, avg(r.stars) AS avg_rating
FROM tm LEFT JOIN r ON r.movie_id = tm.movie_id GROUP BY 1
