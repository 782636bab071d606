-- The field values of `raw`, with its dates parsed.
SELECT * REPLACE (order_date_value AS order_date, ship_date_value AS ship_date)
FROM ({{ cleaning/field_values }})
