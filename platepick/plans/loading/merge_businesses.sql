SELECT
    *,
    CASE
        WHEN business_id NOT IN (SELECT business_id FROM dump_businesses) THEN 'kept'
        WHEN business_id IN (SELECT business_id FROM businesses) THEN 'replaced'
        ELSE 'inserted'
    END AS change
FROM merged_businesses
