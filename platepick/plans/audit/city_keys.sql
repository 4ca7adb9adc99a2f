SELECT
    city_key, sum(uses)::BIGINT AS restaurants, count(*) AS spellings,
    first(city ORDER BY uses DESC, city) AS display_name
FROM (SELECT city_key, city, count(*) AS uses FROM restaurants WHERE city_key IS NOT NULL GROUP BY ALL)
GROUP BY ALL
