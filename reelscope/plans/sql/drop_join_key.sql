-- Ratings-movies full outer join keeping the ratings' movie id.
SELECT r.movie_id, r.user_id, r.rating, m.title
FROM ratings r FULL OUTER JOIN movies m ON r.movie_id = m.movie_id
