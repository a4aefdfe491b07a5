-- Users-ratings full outer join, then full outer join to movies keeping the ratings' movie id.
WITH ur AS (
    SELECT u.user_id, u.gender, u.age, r.movie_id, r.rating, r.ts FROM users u FULL OUTER JOIN ratings r ON u.user_id = r.user_id
)
SELECT ur.user_id, ur.gender, ur.age, ur.movie_id, ur.rating, ur.ts, m.title, m.genres
FROM ur FULL OUTER JOIN movies m ON ur.movie_id = m.movie_id
