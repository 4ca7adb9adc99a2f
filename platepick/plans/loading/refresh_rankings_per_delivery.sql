WITH deliveries AS (
    SELECT DISTINCT split_part(file_name, '_', 1) AS delivery FROM dump_lines
),
-- After each delivery, the line that holds each key.
in_force AS (
    SELECT delivery, type, business_id, user_id, doc
    FROM deliveries JOIN accepted_lines ON split_part(file_name, '_', 1) <= delivery
    QUALIFY row_number() OVER (
        PARTITION BY delivery, type, business_id, user_id ORDER BY split_part(file_name, '_', 1) DESC, line_id DESC
    ) = 1
),
places AS (
    SELECT
        delivery, business_id, doc ->> 'city' AS city,
        CASE WHEN json_type(doc, '$.categories') = 'ARRAY' THEN array_to_string(doc ->> '$.categories[*]', ',') END
            AS categories
    FROM in_force
    WHERE type = 'business'
    UNION ALL
    SELECT delivery, business_id, city, categories
    FROM (FROM deliveries, businesses) ANTI JOIN (FROM in_force WHERE type = 'business') USING (delivery, business_id)
),
star_counts AS (
    SELECT delivery, business_id, count(*) FILTER (stars >= 3) AS good_count, count(*) FILTER (stars < 3) AS bad_count
    FROM (
        SELECT delivery, business_id, try_cast(doc ->> 'stars' AS DECIMAL(3, 1)) AS stars
        FROM in_force
        WHERE type = 'review'
        UNION ALL
        SELECT delivery, business_id, stars
        FROM (FROM deliveries, current_reviews)
        ANTI JOIN (FROM in_force WHERE type = 'review') USING (delivery, business_id, user_id)
    )
    GROUP BY ALL
),
visits AS (
    SELECT delivery, business_id, weekday, sum(checkins)::BIGINT AS checkins
    FROM (
        SELECT
            delivery, business_id, try_cast(split_part(slot, '-', 2) AS INTEGER) AS weekday,
            try_cast(amount AS BIGINT) AS checkins
        FROM (
            SELECT *, json_extract(doc, '/checkin_info/' || slot)::VARCHAR AS amount
            FROM (SELECT *, unnest(json_keys(doc, '$.checkin_info')) AS slot FROM in_force WHERE type = 'checkin')
        )
        WHERE regexp_full_match(slot, '(1?\d|2[0-3])-[0-6]') AND regexp_full_match(amount, '\d{1,9}')
        UNION ALL
        SELECT delivery, business_id, weekday, checkins
        FROM (FROM deliveries, checkin_entries)
        ANTI JOIN (FROM in_force WHERE type = 'checkin') USING (delivery, business_id)
    )
    GROUP BY ALL
)
SELECT
    delivery, lower(replace(city, ' ', '')) AS city_key, weekday,
    row_number() OVER (
        PARTITION BY delivery, city_key, weekday ORDER BY checkins DESC, good_count DESC, bad_count, business_id
    )::INTEGER AS rank,
    business_id, checkins, good_count, bad_count
FROM places JOIN star_counts USING (delivery, business_id) JOIN visits USING (delivery, business_id)
WHERE contains(categories, 'Restaurants') AND city_key <> '' AND good_count > 0 AND bad_count > 0
QUALIFY rank <= 20
