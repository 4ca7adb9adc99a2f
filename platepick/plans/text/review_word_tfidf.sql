SELECT *, tf * ln(((SELECT count(*) FROM restaurant_reviews) + 1) / (df + 1)) AS weight
FROM (
    SELECT review_id, word, count(*)::INTEGER AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM review_words
    GROUP BY review_id, word
)
