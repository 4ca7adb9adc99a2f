SELECT city_key, weekday, rank, business_id, name, checkins, good_count, bad_count FROM eligible WHERE rank <= 20
