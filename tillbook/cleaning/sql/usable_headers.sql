-- The header fields of the files that are not rejected.
SELECT * FROM ({{ cleaning/normalize_columns }})
QUALIFY bool_and(status IN ('known', 'unknown')) OVER (PARTITION BY file_id)
