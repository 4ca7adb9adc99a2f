SELECT type AS record_type, business_id, user_id, max(line_id) AS line_id, count(*) AS writes
FROM accepted_lines
GROUP BY ALL
