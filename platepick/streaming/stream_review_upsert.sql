SELECT business_id, user_id, review_id, stars, text, review_date FROM current_reviews
