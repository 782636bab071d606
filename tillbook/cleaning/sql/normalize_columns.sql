WITH named AS (
    SELECT file_id, position, field AS raw_header,
           field.regexp_replace('^\s+|\s+$', '', 'g').lower()
                .regexp_replace('[\s/-]+', '_', 'g').regexp_replace('\W', '', 'g') AS column_name
    FROM ({{ cleaning/file_fields }})
    WHERE record = 1
)
SELECT *,
       CASE WHEN column_name = '' THEN 'empty'
            WHEN count(*) OVER (PARTITION BY file_id, column_name) > 1 THEN 'collides'
            WHEN column_name IN ({{ cleaning/order_column_names }}) THEN 'known'
            ELSE 'unknown' END AS status
FROM named
