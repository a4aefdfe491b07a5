-- Delivered rows (last line per id) replace or add catalog movies.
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
)
SELECT movie_id, title, genres, 'delivery' AS source FROM last
UNION ALL
SELECT movie_id, title, genres, 'catalog' FROM movies m WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.movie_id = m.movie_id)
