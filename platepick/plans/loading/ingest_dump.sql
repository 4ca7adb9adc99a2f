SELECT
    CASE WHEN d.type IN ('business', 'review', 'checkin', 'tip') THEN d.type ELSE 'other' END AS record_type,
    count(*) AS lines,
    count(*) FILTER (is_live IS NULL) AS rejected,
    count(*) FILTER (NOT is_live) AS superseded,
    count(*) FILTER (is_live) AS stored
FROM dump_records AS d LEFT JOIN accepted_lines USING (line_id)
GROUP BY ALL
