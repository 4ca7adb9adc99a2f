SELECT tag, count(*) AS posts, business_id, distance
FROM tagged_posts LEFT JOIN (SELECT * FROM tag_matches WHERE distance <= 3) USING (tag)
GROUP BY ALL
