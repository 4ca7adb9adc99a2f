WITH tags AS (
    SELECT lower(regexp_replace(tag, '[^a-zA-Z0-9]', '', 'g')) AS tag_key, count(*) AS posts
    FROM tagged_posts
    GROUP BY ALL
),
names AS (
    SELECT lower(regexp_replace(name, '[^a-zA-Z0-9]', '', 'g')) AS name_key, count(*) AS restaurants
    FROM restaurants
    GROUP BY ALL
)
SELECT
    tag_key, row_number() OVER (PARTITION BY tag_key ORDER BY distance, name_key)::INTEGER AS rank,
    name_key, distance, restaurants, posts
FROM (SELECT *, levenshtein(tag_key, name_key)::INTEGER AS distance FROM tags, names)
WHERE tag_key <> '' AND name_key <> '' AND distance <= 3
QUALIFY rank <= 3
