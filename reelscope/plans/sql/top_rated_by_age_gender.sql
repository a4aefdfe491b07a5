-- Per (age, gender) cell of users with both present, its raters' ten best movies.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), j AS (
    SELECT u.age, u.gender, r.movie_id, r.stars FROM users u JOIN r ON u.user_id = r.user_id
    WHERE u.age IS NOT NULL AND u.gender IS NOT NULL
), g AS (
    SELECT j.age, j.gender, j.movie_id, m.title, sum(j.stars) AS s, count(j.stars) AS c
    FROM j LEFT JOIN movies m ON m.movie_id = j.movie_id
    GROUP BY 1, 2, 3, 4
), a AS (SELECT age, gender, movie_id, title, CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c END AS avg_rating FROM g),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY age, gender ORDER BY avg_rating DESC NULLS LAST, movie_id) AS INTEGER) AS rank FROM a)
SELECT age, gender, rank, movie_id, title, avg_rating FROM k WHERE rank <= 10
