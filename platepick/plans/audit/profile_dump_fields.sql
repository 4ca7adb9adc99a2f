WITH objects AS (
    SELECT coalesce(type, '(none)') AS record_type, doc, count(*) OVER (PARTITION BY coalesce(type, '(none)')) AS total
    FROM dump_records
    WHERE doc IS NOT NULL
),
fields AS (
    SELECT record_type, total, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind FROM objects
)
SELECT
    record_type,
    field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_kind,
    count(*) AS lines,
    count(*) / any_value(total) AS share
FROM fields
GROUP BY ALL
