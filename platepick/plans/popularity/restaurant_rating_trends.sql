SELECT
    business_id, count(*) AS reviews, min(day) AS first_day, max(day) AS last_day, avg(stars::DOUBLE) AS mean_stars,
    regr_slope(stars::DOUBLE, day - DATE '1970-01-01') * 365.25 AS stars_per_year
FROM (SELECT *, review_date::DATE AS day FROM ratings WHERE review_date IS NOT NULL)
GROUP BY business_id
HAVING first_day < last_day
