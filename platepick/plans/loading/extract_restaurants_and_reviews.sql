SELECT business_id, user_id, name, text, r.stars
FROM current_reviews AS r JOIN restaurants USING (business_id)
