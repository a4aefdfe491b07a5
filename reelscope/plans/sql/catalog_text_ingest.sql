-- Raw delivery lines decoded as ISO-8859-1, one trailing CR removed, split on '::'.
WITH d AS (
    SELECT line_no, regexp_replace(array_to_string(list_transform(range(0, len(hex(raw)), 2), lambda i: chr(('0x' || substr(hex(raw), i + 1, 2))::INTEGER)), ''), '\r$', '') AS text FROM catalog_lines
), f AS (SELECT line_no, string_split(text, '::') AS fields FROM d WHERE text <> '')
SELECT line_no,
       CASE WHEN regexp_full_match(regexp_replace(fields[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(fields[1], '^\s+|\s+$', '', 'g') AS BIGINT) END AS movie_id,
       NULLIF(fields[2], '') AS title, NULLIF(fields[3], '') AS genres
FROM f
