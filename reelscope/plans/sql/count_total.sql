-- Rows of the users-ratings full outer join.
SELECT count(*) AS n_rows FROM users u FULL OUTER JOIN ratings r ON u.user_id = r.user_id
