WITH raw AS (FROM raw_order_lines)
SELECT {{ cleaning/amounts_as_doubles }}, {{ cleaning/derived_columns }}
FROM ({{ cleaning/cleaned_rows }})
