SELECT * FROM ({{ changes/all_versions }})
QUALIFY row_number() OVER (PARTITION BY row_id {{ changes/newest_first }}) = 1
