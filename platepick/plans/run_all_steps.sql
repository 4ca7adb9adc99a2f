WITH merged_restaurants AS (
    SELECT business_id, name FROM merged_businesses WHERE contains(categories, 'Restaurants')
),
their_reviews AS (
    SELECT * FROM merged_reviews JOIN merged_restaurants USING (business_id)
),
rated_posts AS (
    SELECT * FROM tagged_posts WHERE EXISTS (SELECT 1 FROM merged_restaurants WHERE name IS NOT NULL)
)
SELECT 'business' AS dataset, count(*) AS row_count FROM merged_businesses
UNION ALL SELECT 'checkin', count(*)
    FROM (SELECT business_id FROM checkins UNION SELECT business_id FROM live_lines WHERE type = 'checkin')
UNION ALL SELECT 'review', count(*) FROM merged_reviews
UNION ALL SELECT 'tip', count(*) FROM merged_tips
UNION ALL SELECT 'restaurants', count(*) FROM merged_restaurants
UNION ALL SELECT 'restaurant_reviews', count(*) FROM their_reviews
UNION ALL SELECT 'features', count(stars) FROM their_reviews
UNION ALL SELECT 'good_bad', count(*)
    FROM (SELECT 1 FROM their_reviews GROUP BY business_id HAVING min(stars) < 3 AND max(stars) >= 3)
UNION ALL SELECT 'post_ratings', count(*) FROM rated_posts
UNION ALL SELECT 'ratings', (SELECT count(stars) FROM their_reviews) + (SELECT count(*) FROM rated_posts)
