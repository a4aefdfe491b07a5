-- Tags typed: text unchanged, seconds as double, UTC day.
SELECT user_id, movie_id, tag, CAST(ts AS DOUBLE) AS ts_seconds,
       DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS event_date
FROM tags
