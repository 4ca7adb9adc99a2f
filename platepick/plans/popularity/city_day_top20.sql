SELECT rank, business_id, name, checkins, good_count, bad_count
FROM eligible
WHERE city_key = 'portvelmara' AND weekday = 0 AND rank <= 20
