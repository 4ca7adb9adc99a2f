SELECT
    line_id,
    file_name,
    CASE
        WHEN line IS NULL OR regexp_full_match(line, '[ \t-\r]*') THEN 'blank'
        WHEN doc IS NULL THEN 'not_object'
        WHEN type IN ('business', 'review', 'checkin', 'tip') THEN 'bad_key'
        ELSE 'other_type'
    END AS reason,
    line
FROM dump_records ANTI JOIN accepted_lines USING (line_id)
