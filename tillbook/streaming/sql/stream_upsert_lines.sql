SELECT COLUMNS([{{ cleaning/order_column_names }}]), source_update_id
FROM ({{ changes/upserted_lines }})
