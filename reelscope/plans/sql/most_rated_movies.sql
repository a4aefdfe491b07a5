-- Ten movie ids with the most ratings rows, with distinct raters; unknown ids keep their id.
WITH g AS (SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM ratings GROUP BY 1),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY n_rows DESC, movie_id) AS INTEGER) AS rank FROM g)
SELECT k.rank, k.movie_id, m.title, k.n_rows, k.n_users
FROM k LEFT JOIN movies m ON m.movie_id = k.movie_id WHERE k.rank <= 10
