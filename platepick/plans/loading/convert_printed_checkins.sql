WITH hourly AS (
    SELECT c.business_id, slot, count(e.checkins) AS entries, coalesce(sum(e.checkins), 0)::BIGINT AS total
    FROM checkins AS c
    CROSS JOIN range(168) AS week(slot)
    LEFT JOIN checkin_entries AS e ON e.business_id = c.business_id AND weekday * 24 + hour = slot
    GROUP BY ALL
),
shapes AS (
    SELECT business_id, regexp_replace(checkin_info, 'u?''(1?\d|2[0-3])-[0-6]'': \d{1,9}', chr(1), 'g') AS shape
    FROM checkins
)
SELECT
    business_id,
    CASE
        WHEN shape IS NULL THEN 'missing'
        WHEN regexp_full_match(shape, '\{(\x01(, \x01)*)?\}') THEN 'intact'
        ELSE 'damaged'
    END AS status,
    sum(entries)::INTEGER AS entries,
    list(total ORDER BY slot) AS slots
FROM hourly JOIN shapes USING (business_id)
GROUP BY ALL
