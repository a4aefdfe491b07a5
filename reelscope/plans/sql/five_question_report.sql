-- The five standard answers (k = 10, year 2000, age 25, winter) as one table.
SELECT 'top_rated_all_time' AS question, rank, CAST(NULL AS VARCHAR) AS segment, movie_id, title, avg_rating,
       CAST(NULL AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS BIGINT) AS n_rows,
       CAST(NULL AS DOUBLE) AS share, CAST(NULL AS DOUBLE) AS share_rounded
FROM (
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars
    FROM t
), g AS (
    SELECT m.movie_id, m.title, sum(r.stars) AS s, count(r.stars) AS c
    FROM movies m FULL OUTER JOIN r ON m.movie_id = r.movie_id
    GROUP BY m.movie_id, m.title
), a AS (
    SELECT movie_id, title, CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c END AS avg_rating FROM g
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST,
                                        title ASC NULLS LAST) AS INTEGER) AS rank,
       movie_id, title, avg_rating
FROM a
ORDER BY rank
LIMIT 10
)
UNION ALL
SELECT 'top_rated_by_year' AS question, rank, '2000' AS segment, movie_id, title, avg_rating,
       CAST(NULL AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS BIGINT) AS n_rows,
       CAST(NULL AS DOUBLE) AS share, CAST(NULL AS DOUBLE) AS share_rounded
FROM (
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
           CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS yr
    FROM t
), g AS (
    SELECT m.movie_id, m.title, sum(r.stars) AS s, count(r.stars) AS c
    FROM r LEFT JOIN movies m ON m.movie_id = r.movie_id
    WHERE r.yr = 2000
    GROUP BY m.movie_id, m.title
), a AS (
    SELECT movie_id, title, CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c END AS avg_rating FROM g
)
SELECT 2000 AS year,
       CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST,
                                        title ASC NULLS LAST) AS INTEGER) AS rank,
       movie_id, title, avg_rating
FROM a
ORDER BY rank
LIMIT 10
)
UNION ALL
SELECT 'top_rated_by_age' AS question, rank, '25' AS segment, movie_id, title, avg_rating,
       CAST(NULL AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS BIGINT) AS n_rows,
       CAST(NULL AS DOUBLE) AS share, CAST(NULL AS DOUBLE) AS share_rounded
FROM (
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
)
UNION ALL
SELECT 'demographic_activity' AS question, rank, CAST(NULL AS VARCHAR) AS segment, CAST(NULL AS BIGINT) AS movie_id,
       CAST(NULL AS VARCHAR) AS title, CAST(NULL AS DOUBLE) AS avg_rating, age, gender, n_rows, share, share_rounded
FROM (
WITH j AS (
    SELECT u.age, u.gender FROM users u FULL OUTER JOIN ratings r ON u.user_id = r.user_id
), g AS (SELECT age, gender, count(*) AS n_rows FROM j GROUP BY 1, 2),
s AS (
    SELECT *, sum(n_rows) OVER () AS total FROM g
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, age ASC NULLS LAST, gender ASC NULLS LAST) AS INTEGER) AS rank,
       age, gender, n_rows, CAST(n_rows AS DOUBLE) / total AS share,
       CAST((200 * n_rows + total) // (2 * total) AS DOUBLE) / 100 AS share_rounded
FROM s ORDER BY rank LIMIT 10
)
UNION ALL
SELECT 'top_rated_by_season' AS question, rank, 'winter' AS segment, movie_id, title, avg_rating,
       CAST(NULL AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS BIGINT) AS n_rows,
       CAST(NULL AS DOUBLE) AS share, CAST(NULL AS DOUBLE) AS share_rounded
FROM (
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
           month(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS mon
    FROM t
), s AS (
    SELECT * FROM r
    WHERE NOT coalesce(mon IN (3, 4, 5, 6, 7, 8, 9, 10, 11), false)
), g AS (
    SELECT m.movie_id, m.title, sum(s.stars) AS s, count(s.stars) AS c
    FROM s LEFT JOIN movies m ON m.movie_id = s.movie_id
    GROUP BY m.movie_id, m.title
    UNION ALL
    SELECT movie_id, title, NULL, 0
    FROM movies m WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.movie_id = m.movie_id)
), a AS (
    SELECT movie_id, title, CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c END AS avg_rating FROM g
)
SELECT 'winter' AS season,
       CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST,
                                        title ASC NULLS LAST) AS INTEGER) AS rank,
       movie_id, title, avg_rating
FROM a
ORDER BY rank
LIMIT 10
)
