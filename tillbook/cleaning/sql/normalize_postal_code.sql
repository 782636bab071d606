WITH raw AS (FROM raw_order_lines)
SELECT * REPLACE ({{ cleaning/tidy_postal_code }} AS postal_code) FROM ({{ cleaning/text_fields }})
