-- The ten (age, gender) groups with the most activity rows of the users-ratings
-- full outer join, with exact share and share rounded half up (integer arithmetic).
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
