-- Per genre (distinct '|' parts), the ten movies holding it with the best mean.
WITH t AS (
    SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM ratings
), r AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars,
              DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
    FROM t
), mm AS (
    SELECT m.movie_id, m.title, m.genres, CASE WHEN count(r.stars) > 0 THEN CAST(sum(r.stars) AS DOUBLE) / count(r.stars) END AS avg_rating
    FROM movies m LEFT JOIN r ON m.movie_id = r.movie_id
    GROUP BY 1, 2, 3
), g AS (
    SELECT DISTINCT mm.movie_id, mm.title, mm.avg_rating, unnest(string_split(mm.genres, '|')) AS genre FROM mm WHERE genres IS NOT NULL
), k AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC NULLS LAST, movie_id) AS INTEGER) AS rank FROM g)
SELECT genre, rank, movie_id, title, avg_rating FROM k WHERE rank <= 10
