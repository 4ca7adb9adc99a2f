WITH classes AS (
    SELECT rating AS class, ln(count(*) + 100) AS prior FROM ratings GROUP BY rating
),
weights AS (
    SELECT
        review_id, rating, word,
        count(*) * ln(((SELECT count(*) FROM ratings) + 1) / (count(*) OVER (PARTITION BY word) + 1)) AS weight
    FROM review_words
    WHERE rating IS NOT NULL
    GROUP BY review_id, rating, word
),
smoothed AS (
    SELECT class, word, coalesce(total, 0) + 100 AS mass
    FROM classes
    CROSS JOIN (SELECT DISTINCT word FROM weights)
    LEFT JOIN (SELECT rating AS class, word, sum(weight) AS total FROM weights GROUP BY ALL) USING (class, word)
),
evidence AS (
    SELECT review_id, class, sum(weight * likelihood) AS amount
    FROM weights
    JOIN (SELECT *, ln(mass / sum(mass) OVER (PARTITION BY class)) AS likelihood FROM smoothed) USING (word)
    GROUP BY ALL
),
predictions AS (
    SELECT rating AS label, first(class ORDER BY prior + coalesce(amount, 0) DESC, class) AS predicted
    FROM ratings CROSS JOIN classes LEFT JOIN evidence USING (review_id, class)
    GROUP BY review_id, rating
)
SELECT label, predicted, count(*) AS reviews, count(*) / (SELECT count(*) FROM ratings) AS share
FROM predictions
GROUP BY label, predicted
