-- Full outer join of movies and ratings on movie id, keeping the catalog's id.
SELECT m.movie_id, m.title, m.genres, r.user_id, r.rating, r.ts, r.received_at
FROM movies m FULL OUTER JOIN ratings r ON m.movie_id = r.movie_id
