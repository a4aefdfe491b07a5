-- Trimmed title split into base title and trailing '(yyyy)' year.
WITH m AS (SELECT movie_id, regexp_replace(title, '^\s+|\s+$', '', 'g') AS tt FROM movies)
SELECT movie_id,
       CASE WHEN regexp_matches(tt, '\([0-9]{4}\)$') THEN regexp_replace(regexp_replace(tt, '\([0-9]{4}\)$', ''), '\s+$', '') ELSE tt END AS base_title,
       CASE WHEN regexp_matches(tt, '\([0-9]{4}\)$') THEN CAST(regexp_extract(tt, '\(([0-9]{4})\)$', 1) AS INTEGER) END AS release_year
FROM m
