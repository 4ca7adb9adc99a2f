SELECT *, row_number() OVER (PARTITION BY side ORDER BY id) AS ordinal
FROM (
    SELECT 'restaurant' AS side, business_id AS id FROM restaurants
    UNION
    SELECT 'user', user_id FROM restaurant_reviews
)
