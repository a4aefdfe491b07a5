-- Combinations of all five ratings columns occurring more than once.
SELECT user_id, movie_id, rating, ts, received_at, count(*) AS n_copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
