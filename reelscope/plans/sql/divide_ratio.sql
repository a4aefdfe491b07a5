-- Every (age, gender) group's join rows divided by all join rows.
WITH j AS (SELECT u.age, u.gender FROM users u FULL OUTER JOIN ratings r ON u.user_id = r.user_id),
g AS (SELECT age, gender, count(*) AS n_rows FROM j GROUP BY 1, 2)
SELECT age, gender, n_rows, CAST(n_rows AS DOUBLE) / sum(n_rows) OVER () AS share FROM g
