-- Users rows with at least one field outside the documented codes.
WITH f AS (
    SELECT user_id,
           coalesce(gender IN ('M', 'F'), false) AS gender_ok,
           coalesce(age IN (1, 18, 25, 35, 45, 50, 56), false) AS age_ok,
           coalesce(regexp_full_match(occupation, '0|[1-9]|1[0-9]|20'), false) AS occupation_ok,
           coalesce(regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?'), false) AS zip_ok
    FROM users
)
SELECT * FROM f WHERE NOT (gender_ok AND age_ok AND occupation_ok AND zip_ok)
