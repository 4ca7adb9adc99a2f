WITH RECURSIVE links AS MATERIALIZED (
    SELECT business_id, other_id FROM near_listings
),
reached(business_id, origin) AS (
    SELECT business_id, business_id FROM restaurants
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (business_id)
),
clustered AS (
    SELECT business_id, min(origin) AS canonical_id FROM reached GROUP BY ALL
)
SELECT c.business_id, canonical_id, name AS canonical_name, count(*) OVER (PARTITION BY canonical_id) AS listings
FROM clustered AS c JOIN restaurants AS r ON r.business_id = canonical_id
