-- The exact figures, which the sketches give too as long as an audience fits into one.
WITH audiences AS (
    SELECT brand, list(DISTINCT user_id) AS users FROM raw_events
    WHERE user_id <> '' AND brand IS NOT NULL
    GROUP BY 1
)
SELECT a.brand AS brand_a, b.brand AS brand_b, len(a.users) AS users_a, len(b.users) AS users_b,
       len(list_intersect(a.users, b.users)) AS shared_users
FROM audiences a JOIN audiences b ON a.brand < b.brand
