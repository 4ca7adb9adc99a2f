SELECT
    request_id,
    CASE
        WHEN business_id IS NOT NULL THEN 'answered'
        WHEN city_key IS NOT NULL AND weekday BETWEEN 0 AND 6 THEN 'no_match'
        ELSE 'invalid'
    END AS status,
    business_id,
    checkins
FROM requests LEFT JOIN (SELECT * FROM eligible WHERE rank = 1) USING (city_key, weekday)
