-- The terms that the jobs' SQL statements share.
WITH restaurants AS (
    SELECT *, nullif(lower(replace(city, ' ', '')), '') AS city_key
    FROM businesses
    WHERE contains(categories, 'Restaurants')
),
current_reviews AS (
    SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY business_id, user_id ORDER BY review_id DESC) = 1
),
current_tips AS (
    SELECT * FROM tips QUALIFY row_number() OVER (PARTITION BY business_id, user_id ORDER BY tip_id DESC) = 1
),
restaurant_reviews AS (
    SELECT * FROM current_reviews WHERE business_id IN (SELECT business_id FROM restaurants)
),
ratings AS (
    SELECT *, ceil(stars - 0.5)::INTEGER AS rating FROM restaurant_reviews WHERE stars IS NOT NULL
),
good_bad AS (
    SELECT business_id, count(*) FILTER (stars >= 3) AS good_count, count(*) FILTER (stars < 3) AS bad_count
    FROM restaurant_reviews
    GROUP BY business_id
),
two_sided AS (
    SELECT * FROM good_bad WHERE good_count > 0 AND bad_count > 0
),

stop_list AS (
    SELECT coalesce(list(word), []) AS stops FROM stop_words
),
-- One row per occurrence of a word in a current restaurant review.
review_words AS (
    SELECT review_id, business_id, stars, ceil(stars - 0.5)::INTEGER AS rating, lower(run) AS word
    FROM (SELECT *, unnest(regexp_extract_all(text, '[a-zA-Z]+')) AS run FROM restaurant_reviews)
    WHERE lower(run) NOT IN (SELECT word FROM stop_words)
),

checkin_entries AS (
    SELECT business_id, parts[2]::INTEGER AS weekday, parts[1]::INTEGER AS hour, parts[3]::BIGINT AS checkins
    FROM (
        SELECT
            business_id,
            regexp_extract_all(unnest(regexp_extract_all(checkin_info, '''(1?\d|2[0-3])-[0-6]'': \d+')), '\d+') AS parts
        FROM checkins
    )
    WHERE length(parts[3]) <= 9
),
day_checkins AS (
    SELECT business_id, weekday, city_key, sum(checkins)::BIGINT AS checkins
    FROM checkin_entries JOIN restaurants USING (business_id)
    WHERE city_key IS NOT NULL
    GROUP BY ALL
),
-- The restaurants that can be recommended, with their place in the city's ranking for the weekday.
eligible AS (
    SELECT
        day_checkins.*, name, good_count, bad_count,
        row_number() OVER (
            PARTITION BY day_checkins.city_key, weekday ORDER BY checkins DESC, good_count DESC, bad_count, business_id
        )::INTEGER AS rank
    FROM day_checkins JOIN two_sided USING (business_id) JOIN restaurants USING (business_id)
),
requests AS (
    SELECT DISTINCT request_id, user_id, nullif(lower(replace(city, ' ', '')), '') AS city_key, weekday
    FROM visit_requests
),

tagged_posts AS (
    SELECT DISTINCT
        post_id, user_id, posted_at, split_part(line, '#', 1) AS body,
        regexp_replace(split_part(line, '#', 2), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS tag
    FROM posts
    WHERE contains(line, '#')
),
-- levenshtein() counts bytes. To count code points, one side's characters beyond ASCII are swapped for control
-- characters on both sides, and those that only the other side has for chr(127).
spare_bytes AS (
    SELECT string_agg(chr(code::INTEGER), '') AS spare FROM range(1, 32) AS codes(code) WHERE code NOT BETWEEN 9 AND 13
),
tag_distances AS (
    SELECT
        tag, business_id, name,
        levenshtein(
            translate(tag, wide, spare), regexp_replace(translate(name, wide, spare), '[^\x00-\x7f]', chr(127), 'g')
        )::INTEGER AS distance
    FROM (SELECT DISTINCT tag, regexp_replace(tag, '[\x00-\x7f]', '', 'g') AS wide FROM tagged_posts),
        restaurants, spare_bytes
    WHERE name IS NOT NULL
),
tag_matches AS (
    SELECT * FROM tag_distances QUALIFY row_number() OVER (PARTITION BY tag ORDER BY distance, business_id) = 1
),
near_listings AS (
    SELECT
        a.business_id, b.business_id AS other_id, a.city_key,
        levenshtein(
            translate(lower(a.name), wide, spare),
            regexp_replace(translate(lower(b.name), wide, spare), '[^\x00-\x7f]', chr(127), 'g')
        )::INTEGER AS distance,
        coalesce(a.full_address = b.full_address, false) AS same_address
    FROM (SELECT *, regexp_replace(lower(name), '[\x00-\x7f]', '', 'g') AS wide FROM restaurants) AS a,
        restaurants AS b, spare_bytes
    WHERE a.city_key = b.city_key AND a.business_id <> b.business_id AND distance <= 2
),

dump_objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS doc
    FROM dump_lines
),
dump_records AS (
    SELECT
        *,
        CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> 'type' END AS type,
        CASE WHEN json_type(doc, '$.business_id') = 'VARCHAR' THEN nullif(doc ->> 'business_id', '') END AS business_id,
        CASE
            WHEN (doc ->> 'type') IN ('business', 'checkin') THEN ''
            WHEN json_type(doc, '$.user_id') = 'VARCHAR' THEN nullif(doc ->> 'user_id', '')
        END AS user_id
    FROM dump_objects
),
accepted_lines AS (
    SELECT *, line_id = max(line_id) OVER (PARTITION BY type, business_id, user_id) AS is_live
    FROM dump_records
    WHERE type IN ('business', 'review', 'checkin', 'tip') AND business_id IS NOT NULL AND user_id IS NOT NULL
),
live_lines AS (
    SELECT
        *,
        try_cast(doc ->> 'stars' AS DECIMAL(3, 1)) AS stars,
        try_cast(regexp_extract(doc ->> 'date', '^\d{4}-\d\d-\d\d$') AS TIMESTAMP) AS written
    FROM accepted_lines
    WHERE is_live
),
dump_businesses AS (
    SELECT
        business_id, doc ->> 'name' AS name, doc ->> 'city' AS city, doc ->> 'state' AS state,
        doc ->> 'full_address' AS full_address,
        try_cast(doc ->> 'latitude' AS DOUBLE)::VARCHAR AS latitude,
        try_cast(doc ->> 'longitude' AS DOUBLE)::VARCHAR AS longitude,
        stars, try_cast(trunc(try_cast(doc ->> 'review_count' AS DOUBLE)) AS INTEGER) AS review_count,
        CASE WHEN json_type(doc, '$.categories') = 'ARRAY'
            THEN coalesce(array_to_string(doc ->> '$.categories[*]', ','), '')
        END AS categories
    FROM live_lines
    WHERE type = 'business'
),
dump_reviews AS (
    SELECT business_id, user_id, stars, replace(doc ->> 'text', chr(10), '') AS text, written AS review_date
    FROM live_lines
    WHERE type = 'review'
),
dump_tips AS (
    SELECT
        business_id, user_id, regexp_replace(doc ->> 'text', '^[ \t-\r]+|[ \t-\r]+$|\n', '', 'g') AS text,
        try_cast(trunc(try_cast(doc ->> 'likes' AS DOUBLE)) AS INTEGER) AS likes, written AS tip_date
    FROM live_lines
    WHERE type = 'tip'
),
dump_checkin_entries AS (
    SELECT
        business_id, try_cast(split_part(slot, '-', 2) AS INTEGER) AS weekday,
        try_cast(split_part(slot, '-', 1) AS INTEGER) AS hour, try_cast(amount AS BIGINT) AS checkins
    FROM (
        SELECT business_id, slot, json_extract(doc, '/checkin_info/' || slot)::VARCHAR AS amount
        FROM (SELECT *, unnest(json_keys(doc, '$.checkin_info')) AS slot FROM live_lines WHERE type = 'checkin')
    )
    WHERE regexp_full_match(slot, '(1?\d|2[0-3])-[0-6]') AND regexp_full_match(amount, '\d{1,9}')
),

-- The stored tables after the dump has been upserted.
merged_businesses AS (
    SELECT * FROM dump_businesses
    UNION ALL
    SELECT * FROM businesses ANTI JOIN dump_businesses USING (business_id)
),
merged_reviews AS (
    SELECT * FROM dump_reviews
    UNION ALL
    SELECT * EXCLUDE (review_id) FROM current_reviews ANTI JOIN dump_reviews USING (business_id, user_id)
),
merged_tips AS (
    SELECT * FROM dump_tips
    UNION ALL
    SELECT * EXCLUDE (tip_id) FROM current_tips ANTI JOIN dump_tips USING (business_id, user_id)
),
merged_checkin_entries AS (
    SELECT * FROM dump_checkin_entries
    UNION ALL
    SELECT * FROM checkin_entries WHERE business_id NOT IN (SELECT business_id FROM live_lines WHERE type = 'checkin')
)
