SELECT request_id, place AS rank, business_id, checkins
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY rank)::INTEGER AS place
    FROM requests JOIN eligible USING (city_key, weekday) ANTI JOIN reviews USING (business_id, user_id)
)
WHERE place <= 20
