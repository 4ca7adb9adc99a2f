-- Every restaurant takes the smallest label among those of its customers' restaurants, until none changes.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT business_id, user_id FROM ratings
),
passes(business_id, component_id, is_final) AS (
    SELECT DISTINCT business_id, business_id, false FROM edges
    UNION ALL
    SELECT business_id, min(offered), bool_and(min(offered) = min(component_id)) OVER ()
    FROM (
        SELECT *, min(component_id) OVER (PARTITION BY user_id) AS offered
        FROM passes JOIN edges USING (business_id)
        WHERE NOT is_final
    )
    GROUP BY business_id
),
labelled AS (
    SELECT business_id, component_id FROM passes WHERE is_final
)
SELECT *
FROM labelled
JOIN (
    SELECT
        component_id, count(DISTINCT business_id) AS restaurants, count(DISTINCT user_id) AS users, count(*) AS ratings
    FROM labelled JOIN edges USING (business_id)
    GROUP BY component_id
) USING (component_id)
