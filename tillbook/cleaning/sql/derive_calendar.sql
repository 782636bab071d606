SELECT row_id, order_year, order_month, order_quarter, order_month_name
FROM ({{ cleaning/derive_line_columns }})
