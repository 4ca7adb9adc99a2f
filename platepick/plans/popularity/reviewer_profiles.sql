WITH rated AS (
    SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ratings GROUP BY ALL
),
homes AS (
    SELECT user_id, first(city_key ORDER BY visits DESC, city_key) AS home_city
    FROM (SELECT user_id, city_key, count(*) AS visits FROM ratings JOIN restaurants USING (business_id) GROUP BY ALL)
    WHERE city_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_id, reviewers.user_id IS NOT NULL AS registered, fans, coalesce(rated.ratings, 0) AS ratings,
    mean_rating, home_city
FROM reviewers FULL JOIN rated USING (user_id) LEFT JOIN homes USING (user_id)
