SELECT row_id, revenue_per_unit FROM ({{ cleaning/derive_line_columns }})
