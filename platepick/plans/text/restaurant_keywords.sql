WITH scored AS (
    SELECT
        business_id, word, count(*) AS occurrences,
        count(*) * ln(
            ((SELECT count(DISTINCT business_id) FROM review_words) + 1) / (count(*) OVER (PARTITION BY word) + 1)
        ) AS score
    FROM review_words
    GROUP BY business_id, word
)
SELECT
    business_id, row_number() OVER (PARTITION BY business_id ORDER BY round(score, 9) DESC, word)::INTEGER AS rank,
    word, occurrences, score
FROM scored
QUALIFY rank <= 5
