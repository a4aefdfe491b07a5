-- Raw delivery lines that are not clean movie rows, with the first failing reason.
WITH d AS (
    SELECT line_no, raw, regexp_replace(array_to_string(list_transform(range(0, len(hex(raw)), 2), lambda i: chr(('0x' || substr(hex(raw), i + 1, 2))::INTEGER)), ''), '\r$', '') AS text FROM catalog_lines
), f AS (
    SELECT *, string_split(text, '::') AS fields,
           min(line_no) OVER (PARTITION BY raw) AS first_line
    FROM d
), x AS (
    SELECT line_no, raw,
           CASE WHEN text = '' THEN 'blank'
                WHEN NOT regexp_full_match(regexp_replace(fields[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                     OR TRY_CAST(regexp_replace(fields[1], '^\s+|\s+$', '', 'g') AS BIGINT) IS NULL THEN 'bad_id'
                WHEN len(fields) < 3 THEN 'short_row'
                WHEN len(fields) > 3 THEN 'extra_fields'
                WHEN regexp_matches(text, '[\x{80}-\x{ff}]') AND try(decode(raw)) IS NOT NULL THEN 'not_latin1'
                WHEN line_no > first_line THEN 'repeat' END AS reason
    FROM f
)
SELECT * FROM x WHERE reason IS NOT NULL
