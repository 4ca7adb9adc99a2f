WITH vocabulary AS (
    SELECT DISTINCT word FROM review_words WHERE rating IS NOT NULL
),
gaps AS (
    SELECT token, count(*) AS occurrences, count(DISTINCT post_id) AS posts
    FROM (SELECT post_id, unnest(string_split(body, ' ')) AS token FROM tagged_posts)
    WHERE token <> '' AND lower(token) NOT IN (SELECT word FROM stop_words) AND token NOT IN (FROM vocabulary)
    GROUP BY token
),
cleaned AS (
    SELECT token, bool_and(lower(run) IN (FROM vocabulary)) AS all_known
    FROM (SELECT token, unnest(regexp_extract_all(token, '[a-zA-Z]+')) AS run FROM gaps)
    WHERE lower(run) NOT IN (SELECT word FROM stop_words)
    GROUP BY token
)
SELECT gaps.*, coalesce(all_known, false) AS fixable FROM gaps LEFT JOIN cleaned USING (token)
