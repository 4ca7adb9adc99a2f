SELECT
    business_id, weekday, sum(total)::BIGINT AS checkins,
    first(hour ORDER BY total DESC, hour) AS peak_hour, max(total)::BIGINT AS peak_checkins
FROM (SELECT business_id, weekday, hour, sum(checkins) AS total FROM checkin_entries GROUP BY ALL)
WHERE business_id IN (SELECT business_id FROM restaurants)
GROUP BY ALL
