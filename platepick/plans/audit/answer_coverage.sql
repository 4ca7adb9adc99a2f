SELECT
    r.city_key,
    week.weekday::INTEGER AS weekday,
    count(*) AS restaurants,
    count(checkins) AS with_checkins,
    count(good_count) AS two_sided,
    count(checkins + good_count) AS eligible
FROM restaurants AS r
CROSS JOIN range(7) AS week(weekday)
LEFT JOIN day_checkins AS d ON d.business_id = r.business_id AND d.weekday = week.weekday
LEFT JOIN two_sided AS t ON t.business_id = r.business_id
WHERE r.city_key IS NOT NULL
GROUP BY ALL
