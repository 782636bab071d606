SELECT row_id, {{ cleaning/derived_columns }} FROM order_lines
