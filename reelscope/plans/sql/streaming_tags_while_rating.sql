-- Different tags with their author's ratings within an hour; ratings received over a day late are ignored.
WITH t AS (SELECT DISTINCT user_id, movie_id, tag, ts FROM tags WHERE ts IS NOT NULL),
r AS (
    SELECT user_id, movie_id, ts FROM ratings
    WHERE ts IS NOT NULL AND epoch_us(received_at) - ts * 1000000 <= 86400000000
)
SELECT t.user_id, t.movie_id, t.tag, t.ts, count(r.ts) AS n_ratings, coalesce(bool_or(r.movie_id = t.movie_id), false) AS rated_movie
FROM t LEFT JOIN r ON r.user_id = t.user_id AND r.ts BETWEEN t.ts - 3600 AND t.ts + 3600
GROUP BY ALL
