-- Every subset of year, season, age and gender, with exact distinct raters.
WITH t AS (
    SELECT user_id, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day FROM ratings
), r AS (
    SELECT t.user_id, CAST(year(day) AS INTEGER) AS year,
           CASE WHEN month(day) IN (3, 4, 5) THEN 'spring' WHEN month(day) IN (6, 7, 8) THEN 'summer'
                WHEN month(day) IN (9, 10, 11) THEN 'fall' ELSE 'winter' END AS season,
           u.age, u.gender,
           CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(txt, '^[+-]?[0-9]+') AS INTEGER) END AS stars
    FROM t LEFT JOIN users u ON u.user_id = t.user_id
)
SELECT grouping(year) = 0 AS by_year, grouping(season) = 0 AS by_season, grouping(age) = 0 AS by_age, grouping(gender) = 0 AS by_gender,
       year, season, age, gender, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, avg(stars) AS avg_rating
FROM r GROUP BY CUBE (year, season, age, gender)
