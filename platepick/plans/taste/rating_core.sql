-- Each pass keeps the ratings whose two ends have five. The pass in which all ratings do is the core.
WITH RECURSIVE passes(business_id, user_id, rating, user_ratings, restaurant_ratings, is_core) AS (
    SELECT business_id, user_id, rating, 5::BIGINT, 5::BIGINT, false FROM ratings
    UNION ALL
    SELECT *, min(least(by_user, by_restaurant)) OVER () >= 5
    FROM (
        SELECT
            business_id, user_id, rating,
            count(*) OVER (PARTITION BY user_id) AS by_user, count(*) OVER (PARTITION BY business_id) AS by_restaurant
        FROM passes
        WHERE user_ratings >= 5 AND restaurant_ratings >= 5 AND NOT is_core
    )
)
SELECT * EXCLUDE (is_core) FROM passes WHERE is_core
