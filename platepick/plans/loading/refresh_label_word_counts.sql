SELECT
    ceil(stars - 0.5)::INTEGER AS label,
    lower(run) AS word,
    count(*) AS occurrences,
    count(DISTINCT (business_id, user_id)) AS reviews
FROM (SELECT *, unnest(regexp_extract_all(text, '[a-zA-Z]+')) AS run FROM merged_reviews)
WHERE stars IS NOT NULL
    AND business_id IN (SELECT business_id FROM restaurants)
    AND lower(run) NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
