SELECT
    city_key,
    category,
    count(*) AS restaurants,
    coalesce(sum(good_count), 0)::BIGINT AS good_count,
    coalesce(sum(bad_count), 0)::BIGINT AS bad_count,
    coalesce(sum(total), 0)::BIGINT AS checkins
FROM (SELECT DISTINCT business_id, city_key, unnest(string_split(categories, ',')) AS category FROM restaurants)
LEFT JOIN good_bad USING (business_id)
LEFT JOIN (SELECT business_id, sum(checkins) AS total FROM checkin_entries GROUP BY ALL) USING (business_id)
WHERE city_key IS NOT NULL AND category <> ''
GROUP BY ALL
