SELECT row_id, order_to_ship_days FROM ({{ cleaning/derive_line_columns }})
