WITH known AS (
    SELECT DISTINCT city_key AS suggestion FROM restaurants WHERE city_key IS NOT NULL
),
unknown_cities AS (
    SELECT city_key, regexp_replace(city_key, '[\x00-\x7f]', '', 'g') AS wide, count(*) AS requests
    FROM requests
    WHERE city_key IS NOT NULL AND city_key NOT IN (FROM known)
    GROUP BY ALL
)
SELECT
    city_key, requests, suggestion,
    levenshtein(
        translate(city_key, wide, spare),
        regexp_replace(translate(suggestion, wide, spare), '[^\x00-\x7f]', chr(127), 'g')
    )::INTEGER AS distance
FROM unknown_cities, known, spare_bytes
QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY distance, suggestion) = 1
