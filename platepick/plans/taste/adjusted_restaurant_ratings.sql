-- Odd steps set the restaurants' offsets and even steps the users'; step 19 is the restaurants' tenth.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT business_id, user_id, rating, avg(rating) OVER () AS mean FROM ratings
),
directed AS MATERIALIZED (
    SELECT 0 AS parity, user_id AS source, business_id AS target, rating - mean AS residual FROM edges
    UNION ALL
    SELECT 1, business_id, user_id, rating - mean FROM edges
),
offsets(step, id, amount) AS (
    SELECT DISTINCT 0, user_id, 0::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, target, sum(residual - amount) / (1.1 * count(*))
    FROM offsets JOIN directed ON source = id AND parity = step % 2
    WHERE step < 19
    GROUP BY step, target
)
SELECT business_id, count(*) AS ratings, avg(rating) AS mean_rating, any_value(mean + amount) AS adjusted_rating
FROM edges JOIN offsets ON id = business_id AND step = 19
GROUP BY business_id
