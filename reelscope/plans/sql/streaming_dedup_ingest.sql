-- Final state of the de-duplicated ratings stream: each distinct row once.
SELECT DISTINCT user_id, movie_id, rating, ts, received_at FROM ratings
