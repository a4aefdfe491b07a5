-- Full outer join of users and ratings on user id, keeping the users' id.
SELECT u.user_id, u.gender, u.age, u.occupation, u.zip_code, r.movie_id, r.rating, r.ts
FROM users u FULL OUTER JOIN ratings r ON u.user_id = r.user_id
