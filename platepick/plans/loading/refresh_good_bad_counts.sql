SELECT
    business_id,
    count(*) FILTER (is_stored AND stars >= 3) AS good_before,
    count(*) FILTER (is_stored AND stars < 3) AS bad_before,
    count(*) FILTER (NOT is_stored AND stars >= 3) AS good_count,
    count(*) FILTER (NOT is_stored AND stars < 3) AS bad_count
FROM (
    SELECT business_id, stars, true AS is_stored FROM current_reviews
    UNION ALL
    SELECT business_id, stars, false FROM merged_reviews
)
WHERE stars IS NOT NULL AND business_id IN (SELECT business_id FROM restaurants)
GROUP BY ALL
