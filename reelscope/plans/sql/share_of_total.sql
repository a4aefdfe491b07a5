-- Every (age, gender) group with its share of join rows, rounded half up.
WITH j AS (SELECT u.age, u.gender FROM users u FULL OUTER JOIN ratings r ON u.user_id = r.user_id),
g AS (SELECT age, gender, count(*) AS n_rows FROM j GROUP BY 1, 2), s AS (SELECT *, sum(n_rows) OVER () AS total FROM g)
SELECT age, gender, n_rows, CAST(n_rows AS DOUBLE) / total AS share,
       CAST((200 * n_rows + total) // (2 * total) AS DOUBLE) / 100 AS share_rounded
FROM s
