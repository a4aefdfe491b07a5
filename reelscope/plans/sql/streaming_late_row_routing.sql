-- Every ratings row with its route: untimed, late (received more than a day after ts) or on time.
SELECT user_id, movie_id, rating, ts, received_at,
       CASE WHEN ts IS NULL THEN 'untimed'
            WHEN epoch_us(received_at) - ts * 1000000 > 86400000000 THEN 'late'
            ELSE 'on_time' END AS route
FROM ratings
