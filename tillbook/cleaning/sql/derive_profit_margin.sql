SELECT row_id, profit_margin FROM ({{ cleaning/derive_line_columns }})
