WITH business_ids(source_table, row_id, id) AS (
    SELECT 'reviews', review_id, business_id FROM reviews
    UNION SELECT 'tips', tip_id, business_id FROM tips
    UNION SELECT 'checkins', 0, business_id FROM checkins
),
user_ids(source_table, row_id, id) AS (
    SELECT 'reviews', review_id, user_id FROM reviews
    UNION SELECT 'tips', tip_id, user_id FROM tips
    UNION SELECT 'posts', post_id, user_id FROM posts
    UNION SELECT 'visit_requests', request_id, user_id FROM visit_requests
)
SELECT source_table, 'business_id' AS id_column, id AS missing_id, count(*) AS row_count
FROM business_ids
WHERE id NOT IN (SELECT business_id FROM businesses)
GROUP BY ALL
UNION ALL
SELECT source_table, 'user_id', id, count(*)
FROM user_ids
WHERE id IS NOT NULL AND id NOT IN (SELECT user_id FROM reviewers)
GROUP BY ALL
