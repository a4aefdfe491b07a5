-- Per (UTC year, normalized tag): distinct movies, users and rows.
WITH nt AS (
    SELECT * FROM (
        SELECT user_id, movie_id, ts,
               NULLIF(lower(regexp_replace(nfc_normalize(tag), '^\s+|\s+$', '', 'g')), '') AS tag
        FROM tags
    ) WHERE tag IS NOT NULL
)
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year, tag,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users, count(*) AS n_rows
FROM nt WHERE ts IS NOT NULL GROUP BY 1, 2
