SELECT
    business_id, user_id, review_id, stars, text, review_date,
    count(*) OVER pair AS versions,
    max(review_id) OVER pair > review_id AS overtaken
FROM (SELECT DISTINCT * FROM reviews)
WINDOW pair AS (PARTITION BY business_id, user_id)
QUALIFY row_number() OVER (PARTITION BY business_id, user_id ORDER BY review_date DESC NULLS LAST, review_id DESC) = 1
