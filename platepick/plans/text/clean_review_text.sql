SELECT
    business_id,
    user_id,
    CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(kept, ' '), '') END AS clean_text,
    coalesce(len(list_filter(kept, lambda piece: piece <> '')), 0)::INTEGER AS word_count
FROM (
    SELECT
        *,
        list_filter(
            string_split(lower(regexp_replace(text, '[^a-zA-Z]', ' ', 'g')), ' '),
            lambda piece: NOT list_contains(stops, piece)
        ) AS kept
    FROM restaurant_reviews, stop_list
)
