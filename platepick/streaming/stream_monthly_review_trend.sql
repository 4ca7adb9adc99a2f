SELECT
    business_id, date_trunc('month', review_date)::DATE AS month,
    count(*) FILTER (stars >= 3) AS good_count, count(*) FILTER (stars < 3) AS bad_count, avg(stars) AS mean_stars
FROM (SELECT DISTINCT * FROM reviews)
WHERE stars IS NOT NULL AND review_date IS NOT NULL AND business_id IN (SELECT business_id FROM restaurants)
GROUP BY ALL
