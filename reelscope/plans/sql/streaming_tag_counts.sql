-- Final state of the streamed per-movie normalized tag counts.
WITH nt AS (
    SELECT * FROM (
        SELECT movie_id, NULLIF(lower(regexp_replace(nfc_normalize(tag), '^\s+|\s+$', '', 'g')), '') AS tag FROM tags
    ) WHERE tag IS NOT NULL
)
SELECT movie_id, tag, count(*) AS n_rows FROM nt GROUP BY 1, 2
