SELECT
    business_id, name, coalesce(r.reviews, 0) AS reviews, mean_stars, last_review_date,
    coalesce(t.tips, 0) AS tips, top_tip, coalesce(total, 0)::BIGINT AS checkins
FROM restaurants
LEFT JOIN (
    SELECT business_id, count(*) AS reviews, avg(stars) AS mean_stars, max(review_date) AS last_review_date
    FROM current_reviews
    GROUP BY ALL
) AS r USING (business_id)
LEFT JOIN (
    SELECT
        business_id, count(*) AS tips,
        first(text ORDER BY likes DESC NULLS LAST, tip_id DESC) FILTER (text IS NOT NULL) AS top_tip
    FROM current_tips
    GROUP BY ALL
) AS t USING (business_id)
LEFT JOIN (SELECT business_id, sum(checkins) AS total FROM checkin_entries GROUP BY ALL) USING (business_id)
