-- The newest rating of the same user and movie at or before each tag.
WITH numbered AS (SELECT *, row_number() OVER () AS tag_no FROM tags),
found AS (
    SELECT n.tag_no, r.rating, r.ts AS rated_at,
           row_number() OVER (PARTITION BY n.tag_no ORDER BY r.ts DESC, r.received_at DESC, r.rating DESC NULLS LAST) AS place
    FROM numbered n JOIN ratings r ON r.user_id = n.user_id AND r.movie_id = n.movie_id AND r.ts <= n.ts
), f AS (SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM found WHERE place = 1)
SELECT user_id, movie_id, tag, ts, rating,
       CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars, rated_at
FROM numbered LEFT JOIN f USING (tag_no)
