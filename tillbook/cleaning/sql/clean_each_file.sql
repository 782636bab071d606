WITH layouts AS (
    SELECT file_id::VARCHAR AS file_id, list(column_name) AS names
    FROM ({{ cleaning/usable_headers }})
    GROUP BY ALL
), extras AS (
    SELECT file_id, record,
           string_agg(column_name || '=' || field, ';' ORDER BY position) AS extra_fields
    FROM ({{ cleaning/named_fields }})
    WHERE status = 'unknown'
    GROUP BY ALL
), records AS (
    {{ cleaning/file_records }}
), raw AS (
    SELECT COLUMNS(* EXCLUDE (record))::VARCHAR
    FROM records LEFT JOIN extras USING (file_id, record)
), typed AS (
    SELECT * EXCLUDE (names) REPLACE (
               file_id::BIGINT AS file_id,
               {{ cleaning/typed_numbers }},
               if('postal_code' IN names, {{ cleaning/tidy_postal_code }}, NULL) AS postal_code
           )
    FROM ({{ cleaning/distinct_rows }}) JOIN layouts USING (file_id)
    WHERE sales IS NOT NULL AND profit IS NOT NULL
      AND (order_id IS NOT NULL OR 'order_id' NOT IN names)
      AND (quantity IS NOT NULL OR 'quantity' NOT IN names)
)
SELECT {{ cleaning/amounts_as_doubles }}
FROM (
    SELECT * EXCLUDE (extra_fields), {{ cleaning/derived_columns }}, extra_fields
    FROM (SELECT {{ cleaning/without_values }} FROM typed)
)
