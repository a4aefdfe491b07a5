-- Highest mean whole-star rating among raters with age code 25, k = 10.
-- Each rating keeps its own movie id; users of that age without ratings
-- add one group with a NULL movie id and a NULL mean.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars
    FROM t
), j AS (
    SELECT r.movie_id, r.stars FROM users u LEFT JOIN r ON u.user_id = r.user_id WHERE u.age = 25
), g AS (
    SELECT j.movie_id, m.title, sum(j.stars) AS s, count(j.stars) AS c
    FROM j LEFT JOIN movies m ON m.movie_id = j.movie_id
    GROUP BY j.movie_id, m.title
), a AS (
    SELECT movie_id, title, CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c END AS avg_rating FROM g
)
SELECT 25 AS age,
       CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST,
                                        title ASC NULLS LAST) AS INTEGER) AS rank,
       movie_id, title, avg_rating
FROM a
ORDER BY rank
LIMIT 10
