WITH raw AS MATERIALIZED (
    SELECT *, (row_number() OVER ())::VARCHAR AS serial FROM raw_order_lines
), judged AS (
    SELECT serial, concat_ws(',',
        CASE WHEN order_id || sales || profit || quantity || category || region || segment IS NULL
             THEN 'missing_critical' END,
        CASE WHEN order_date IS NOT NULL AND order_date_value IS NULL
               OR ship_date IS NOT NULL AND ship_date_value IS NULL
             THEN 'bad_date' END,
        CASE WHEN row_id IS NOT NULL AND row_id_value IS NULL
               OR sales IS NOT NULL AND sales_value IS NULL
               OR quantity IS NOT NULL AND quantity_value IS NULL
               OR discount IS NOT NULL AND discount_value IS NULL
               OR profit IS NOT NULL AND profit_value IS NULL
             THEN 'bad_number' END,
        -- 1.05005 is the largest margin that still rounds, half to even, to 1.05.
        CASE WHEN abs(profit_value) > 1.05005 * abs(nullif(sales_value, 0))::DECIMAL(30, 2)
             THEN 'margin_range' END
    ) AS reasons
    FROM ({{ cleaning/field_values }})
)
SELECT * EXCLUDE (serial) FROM raw JOIN judged USING (serial) WHERE reasons <> ''
