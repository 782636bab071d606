WITH raw AS (FROM raw_order_lines)
SELECT {{ cleaning/without_values }} FROM ({{ cleaning/distinct_rows }})
