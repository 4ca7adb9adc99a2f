SELECT word, good_reviews, bad_reviews, ((good_reviews + 1) / (good + 2)) / ((bad_reviews + 1) / (bad + 2)) AS lift
FROM (
    SELECT
        word,
        count(DISTINCT review_id) FILTER (stars >= 3) AS good_reviews,
        count(DISTINCT review_id) FILTER (stars < 3) AS bad_reviews
    FROM review_words
    WHERE stars IS NOT NULL
    GROUP BY word
),
(SELECT count(*) FILTER (stars >= 3) AS good, count(*) FILTER (stars < 3) AS bad FROM ratings)
