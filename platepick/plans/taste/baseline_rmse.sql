WITH predictors(predictor) AS (
    VALUES ('overall_mean'), ('restaurant_mean'), ('user_mean')
),
errors AS (
    SELECT
        predictor, review_id, rating - (sum(rating) OVER peers - rating) / nullif(count(*) OVER peers - 1, 0) AS error
    FROM ratings, predictors
    WINDOW peers AS (
        PARTITION BY predictor, CASE predictor WHEN 'restaurant_mean' THEN business_id WHEN 'user_mean' THEN user_id END
    )
)
SELECT predictor, count(error) AS scored, count(review_id) - count(error) AS unscored, sqrt(avg(error * error)) AS rmse
FROM predictors LEFT JOIN errors USING (predictor)
GROUP BY predictor
