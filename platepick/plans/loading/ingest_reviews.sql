SELECT * FROM dump_reviews
