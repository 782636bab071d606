WITH raw AS (FROM raw_order_lines)
SELECT * FROM ({{ cleaning/text_fields }}) WHERE {{ cleaning/is_complete }}
