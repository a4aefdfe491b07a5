-- Per (age, gender) group of users: users, active users, ratings and the two ratios.
WITH pu AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY 1),
g AS (
    SELECT u.age, u.gender, count(*) AS n_users, count(pu.n) AS n_active, CAST(coalesce(sum(pu.n), 0) AS BIGINT) AS n_ratings
    FROM users u LEFT JOIN pu ON u.user_id = pu.user_id
    GROUP BY 1, 2
)
SELECT age, gender, n_users, n_active, n_ratings, CAST(n_active AS DOUBLE) / n_users AS active_share,
       CAST(n_ratings AS DOUBLE) / n_users AS ratings_per_user
FROM g
