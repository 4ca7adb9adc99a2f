SELECT
    post_id, body IS NOT NULL AS accepted, body, tag,
    list_filter(string_split(body, ' '), lambda piece: NOT list_contains(stops, lower(piece))) AS tokens
FROM (SELECT DISTINCT post_id FROM posts) LEFT JOIN tagged_posts USING (post_id) CROSS JOIN stop_list
