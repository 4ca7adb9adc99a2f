SELECT
    business_id,
    coalesce(good_count, 0) AS good_count,
    coalesce(bad_count, 0) AS bad_count,
    business_id IN (SELECT business_id FROM two_sided) AS two_sided
FROM restaurants LEFT JOIN good_bad USING (business_id)
