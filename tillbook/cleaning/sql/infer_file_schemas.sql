WITH fields AS (
    {{ cleaning/named_fields }}
), sizes AS (
    SELECT file_id, count(DISTINCT record) AS size FROM fields GROUP BY ALL
)
SELECT file_id, position, column_name,
       CASE WHEN size IS NULL THEN 'TEXT'
            WHEN count(*) FILTER (field SIMILAR TO ' *[+-]?\d+ *') = size THEN 'INTEGER'
            WHEN count(*) FILTER (field SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 = count(field) THEN 'REAL'
            ELSE 'TEXT' END AS inferred_type,
       coalesce(size, 0) AS records,
       coalesce(size, 0) - count(field) AS missing_count
FROM ({{ cleaning/usable_headers }})
LEFT JOIN sizes USING (file_id)
LEFT JOIN fields USING (file_id, position, column_name)
GROUP BY file_id, position, column_name, size
