WITH dump_users AS (
    SELECT
        user_id,
        doc ->> 'name' AS name,
        try_cast(trunc(try_cast(doc ->> 'review_count' AS DOUBLE)) AS INTEGER) AS review_count,
        try_cast(doc ->> 'average_stars' AS DECIMAL(3, 2)) AS average_stars,
        try_cast(regexp_extract(doc ->> 'member_since', '^\d{4}-\d\d$') || '-01' AS TIMESTAMP) AS member_since,
        try_cast(trunc(try_cast(doc ->> 'fans' AS DOUBLE)) AS INTEGER) AS fans
    FROM dump_records
    WHERE type = 'user' AND user_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
)
SELECT *, if(user_id IN (SELECT user_id FROM reviewers), 'replaced', 'inserted') AS change FROM dump_users
UNION ALL
SELECT *, 'kept' FROM reviewers ANTI JOIN dump_users USING (user_id)
