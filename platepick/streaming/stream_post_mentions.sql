SELECT
    business_id, posted_at::DATE AS day, count(*) AS mentions, count(*) FILTER (distance = 0) AS exact_mentions,
    count(DISTINCT user_id) AS authors
FROM tagged_posts JOIN tag_matches USING (tag)
WHERE posted_at IS NOT NULL
GROUP BY ALL
