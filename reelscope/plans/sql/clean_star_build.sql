-- Newest usable rating of each pair, with the merged catalog and tidy raters.
WITH d AS (
    SELECT line_no, regexp_replace(array_to_string(list_transform(range(0, len(hex(raw)), 2), lambda i: chr(('0x' || substr(hex(raw), i + 1, 2))::INTEGER)), ''), '\r$', '') AS text FROM catalog_lines
), f AS (SELECT line_no, string_split(text, '::') AS fields FROM d WHERE text <> ''),
p AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(regexp_replace(fields[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(fields[1], '^\s+|\s+$', '', 'g') AS BIGINT) END AS movie_id,
           NULLIF(fields[2], '') AS title, NULLIF(fields[3], '') AS genres
    FROM f
), last AS (
    SELECT movie_id, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn FROM p WHERE movie_id IS NOT NULL
    ) WHERE rn = 1
), catalog AS (
    SELECT movie_id, title, genres, 'delivery' AS source FROM last
    UNION ALL
    SELECT movie_id, title, genres, 'catalog' FROM movies m WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.movie_id = m.movie_id)
), r AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings WHERE ts IS NOT NULL
), usable AS (
    SELECT *, CAST(txt AS DOUBLE) AS value FROM r
    WHERE CASE WHEN regexp_full_match(txt, '[0-9]+(\.[0-9]+)?') THEN CAST(txt AS DOUBLE) BETWEEN 0.5 AND 5 AND 2 * CAST(txt AS DOUBLE) = floor(2 * CAST(txt AS DOUBLE)) ELSE FALSE END
), newest AS (
    SELECT u.*, c.title, c.genres, row_number() OVER (PARTITION BY u.user_id, u.movie_id ORDER BY ts DESC, received_at DESC, value DESC) AS place
    FROM usable u JOIN catalog c ON c.movie_id = u.movie_id
)
SELECT n.user_id, n.movie_id, value AS rating, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS event_date,
       regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, genres,
       CASE WHEN upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('M', 'F') THEN upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) END AS gender,
       CASE WHEN age IN (1, 18, 25, 35, 45, 50, 56) THEN age END AS age
FROM newest n JOIN users ON users.user_id = n.user_id WHERE place = 1
