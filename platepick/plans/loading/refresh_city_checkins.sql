SELECT business_id, weekday, lower(replace(city, ' ', '')) AS city_key, sum(checkins)::BIGINT AS checkins
FROM merged_checkin_entries JOIN merged_businesses USING (business_id)
WHERE contains(categories, 'Restaurants') AND replace(city, ' ', '') <> ''
GROUP BY ALL
