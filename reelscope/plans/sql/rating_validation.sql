-- Quarantined ratings rows with the first failing check; k-1 of k identical clean rows are repeats.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), c AS (
    SELECT *,
        CASE
            WHEN txt IS NULL OR NOT regexp_full_match(txt, '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
            WHEN NOT (TRY_CAST(txt AS DECIMAL(38, 10)) BETWEEN 0.5 AND 5
                      AND regexp_full_match(txt, '[0-9]+(\.50*|\.0*)?')) THEN 'out_of_range'
            WHEN ts IS NULL THEN 'no_time'
            WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = t.movie_id) THEN 'unknown_movie'
            WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.user_id) THEN 'unknown_user'
        END AS reason0
    FROM t
), n AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, ts, received_at, reason0 IS NULL) AS rn FROM c
)
SELECT user_id, movie_id, rating, ts, received_at, coalesce(reason0, 'repeat') AS reason
FROM n WHERE reason0 IS NOT NULL OR rn > 1
