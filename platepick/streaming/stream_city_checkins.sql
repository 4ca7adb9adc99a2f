SELECT city_key, weekday, hour, sum(checkins)::BIGINT AS checkins
FROM merged_checkin_entries JOIN restaurants USING (business_id)
WHERE city_key IS NOT NULL
GROUP BY ALL
