SELECT *, {{ cleaning/derived_columns }} FROM order_lines
