SELECT * FROM day_checkins LEFT JOIN two_sided USING (business_id)
