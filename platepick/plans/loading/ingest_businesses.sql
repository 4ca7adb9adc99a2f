SELECT * FROM dump_businesses
