-- Per season (NULL time is winter), the ten best movies by mean whole-star rating;
-- movies never rated are winter groups with a NULL mean.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), s AS (
    SELECT *, CASE WHEN month(day) IN (3, 4, 5) THEN 'spring' WHEN month(day) IN (6, 7, 8) THEN 'summer'
                   WHEN month(day) IN (9, 10, 11) THEN 'fall' ELSE 'winter' END AS season
    FROM r
), g AS (
    SELECT s.season, m.movie_id, m.title, sum(s.stars) AS s, count(s.stars) AS c
    FROM s LEFT JOIN movies m ON m.movie_id = s.movie_id
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'winter', movie_id, title, NULL, 0
    FROM movies m WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.movie_id = m.movie_id)
), a AS (SELECT season, movie_id, title, CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c END AS avg_rating FROM g),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST, title ASC NULLS LAST) AS INTEGER) AS rank FROM a)
SELECT season, rank, movie_id, title, avg_rating FROM k WHERE rank <= 10
