SELECT d.file_name, count(*) AS lines, count(is_live) AS accepted, count(*) FILTER (is_live) AS live
FROM dump_lines AS d LEFT JOIN accepted_lines USING (line_id)
GROUP BY ALL
