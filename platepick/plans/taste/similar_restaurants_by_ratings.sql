WITH scaled AS (
    SELECT business_id, user_id, rating, sqrt(sum(rating * rating) OVER (PARTITION BY business_id)) AS norm FROM ratings
),
pairs AS (
    SELECT
        a.business_id, b.business_id AS other_id, count(*) AS common_users,
        sum(a.rating * b.rating) / any_value(a.norm * b.norm) AS similarity
    FROM scaled AS a JOIN scaled AS b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    WHERE a.norm > 0 AND b.norm > 0
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY round(similarity, 9) DESC, other_id)::INTEGER AS rank,
    other_id, common_users, similarity
FROM pairs
QUALIFY rank <= 10
