-- Final state of the streamed activity per rater (age, gender); unknown raters are (NULL, NULL).
WITH g AS (
    SELECT u.age, u.gender, count(*) AS n_rows FROM ratings r LEFT JOIN users u ON u.user_id = r.user_id GROUP BY 1, 2
)
SELECT age, gender, n_rows, CAST(n_rows AS DOUBLE) / sum(n_rows) OVER () AS share FROM g
