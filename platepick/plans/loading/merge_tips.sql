SELECT
    m.*,
    CASE WHEN d.user_id IS NULL THEN 'kept' WHEN s.user_id IS NULL THEN 'inserted' ELSE 'replaced' END AS change
FROM merged_tips AS m
LEFT JOIN dump_tips AS d USING (business_id, user_id)
LEFT JOIN current_tips AS s USING (business_id, user_id)
