WITH scanned AS ({{ cleaning/csv_scan_raw }}), raw AS (SELECT * EXCLUDE (file_id) FROM scanned)
SELECT {{ cleaning/amounts_as_doubles }}, {{ cleaning/derived_columns }}
FROM ({{ cleaning/cleaned_rows }})
