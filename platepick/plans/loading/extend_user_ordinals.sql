SELECT user_id, row_number() OVER (ORDER BY is_new, user_id) AS ordinal, is_new
FROM (
    SELECT user_id, bool_and(from_dump) AS is_new
    FROM (
        SELECT business_id, user_id, false AS from_dump FROM reviews
        UNION ALL
        SELECT business_id, user_id, true FROM dump_reviews
    )
    WHERE business_id IN (SELECT business_id FROM restaurants)
    GROUP BY user_id
)
