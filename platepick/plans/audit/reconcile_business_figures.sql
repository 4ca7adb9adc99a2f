SELECT
    business_id,
    b.review_count AS listed_count,
    b.stars AS listed_stars,
    count(review_id) AS stored_count,
    avg(r.stars) AS mean_stars,
    b.review_count - count(review_id) AS count_gap
FROM businesses AS b LEFT JOIN current_reviews AS r USING (business_id)
GROUP BY business_id, b.review_count, b.stars
