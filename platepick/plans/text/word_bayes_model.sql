WITH classes AS (
    SELECT rating, ln((count(*) + 100) / sum(count(*) + 100) OVER ()) AS log_prior FROM ratings GROUP BY rating
),
vocabulary AS (
    SELECT word, ln(((SELECT count(*) FROM ratings) + 1) / (count(DISTINCT review_id) + 1)) AS idf
    FROM review_words
    WHERE rating IS NOT NULL
    GROUP BY word
),
sums AS (
    SELECT rating AS label, word, idf * coalesce(occurrences, 0) AS weight_sum, log_prior
    FROM classes
    CROSS JOIN vocabulary
    LEFT JOIN (SELECT rating, word, count(*) AS occurrences FROM review_words GROUP BY ALL) USING (rating, word)
)
SELECT *, ln((weight_sum + 100) / sum(weight_sum + 100) OVER (PARTITION BY label)) AS log_likelihood FROM sums
