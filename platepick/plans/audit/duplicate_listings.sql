SELECT * FROM near_listings WHERE business_id < other_id
