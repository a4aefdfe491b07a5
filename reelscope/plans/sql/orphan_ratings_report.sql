-- Ratings ids absent from movies (kind 'movie') or users (kind 'user'), with row counts.
SELECT 'movie' AS kind, movie_id AS id, count(*) AS n_rows, min(received_at) AS first_received, max(received_at) AS last_received
FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id) GROUP BY 2
UNION ALL
SELECT 'user', user_id, count(*), min(received_at), max(received_at)
FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) GROUP BY 2
