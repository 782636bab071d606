WITH changed AS (
    SELECT *, lag(fields) OVER oldest_first AS fields_before
    FROM ({{ changes/version_fields }})
    WINDOW oldest_first AS (PARTITION BY row_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY fields IS DISTINCT FROM fields_before
)
SELECT {{ cleaning/amounts_as_doubles }}
FROM (
    SELECT * EXCLUDE (update_id, load_date, changed_at, fields, fields_before),
           row_number() OVER oldest_first::INTEGER AS version,
           update_id,
           changed_at AS valid_from,
           lead(changed_at) OVER oldest_first AS valid_to,
           valid_to IS NULL AS is_current,
           if(version > 1, {{ changes/differing_columns }}, NULL) AS changed_columns
    FROM changed
    WINDOW oldest_first AS (PARTITION BY row_id ORDER BY changed_at NULLS FIRST, update_id)
)
