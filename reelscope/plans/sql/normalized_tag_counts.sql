-- Per (movie, normalized tag): rows and distinct taggers.
WITH nt AS (
    SELECT * FROM (
        SELECT user_id, movie_id, ts,
               NULLIF(lower(regexp_replace(nfc_normalize(tag), '^\s+|\s+$', '', 'g')), '') AS tag
        FROM tags
    ) WHERE tag IS NOT NULL
)
SELECT movie_id, tag, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM nt GROUP BY 1, 2
