SELECT
    m.*,
    CASE WHEN d.user_id IS NULL THEN 'kept' WHEN s.user_id IS NULL THEN 'inserted' ELSE 'replaced' END AS change
FROM merged_reviews AS m
LEFT JOIN dump_reviews AS d USING (business_id, user_id)
LEFT JOIN current_reviews AS s USING (business_id, user_id)
