-- Three most widely used normalized tags per movie.
WITH nt AS (
    SELECT * FROM (
        SELECT user_id, movie_id, ts,
               NULLIF(lower(regexp_replace(nfc_normalize(tag), '^\s+|\s+$', '', 'g')), '') AS tag
        FROM tags
    ) WHERE tag IS NOT NULL
), g AS (
    SELECT movie_id, tag, count(DISTINCT user_id) AS n_users, count(*) AS n_rows FROM nt GROUP BY 1, 2
), k AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, n_rows DESC, tag COLLATE "binary") AS INTEGER) AS rank FROM g)
SELECT movie_id, rank, tag, n_users, n_rows FROM k WHERE rank <= 3
