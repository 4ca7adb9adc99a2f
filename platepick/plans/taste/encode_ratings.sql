SELECT user_ordinal, item_ordinal, rating, business_id, user_id
FROM ratings
JOIN (SELECT business_id, row_number() OVER (ORDER BY business_id) AS item_ordinal FROM restaurants) USING (business_id)
JOIN (SELECT review_id, dense_rank() OVER (ORDER BY user_id) AS user_ordinal FROM restaurant_reviews) USING (review_id)
