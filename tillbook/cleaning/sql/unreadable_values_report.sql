WITH raw AS (
    FROM raw_order_lines
), junk AS (
    SELECT order_id,
           if(row_id_value IS NULL, row_id, NULL) AS row_id,
           if(order_date_value IS NULL, order_date, NULL) AS order_date,
           if(ship_date_value IS NULL, ship_date, NULL) AS ship_date,
           if(sales_value IS NULL, sales, NULL) AS sales,
           if(quantity_value IS NULL, quantity, NULL) AS quantity,
           if(discount_value IS NULL, discount, NULL) AS discount,
           if(profit_value IS NULL, profit, NULL) AS profit
    FROM ({{ cleaning/field_values }})
)
SELECT column_name, raw_value, count(*) AS occurrences, count(DISTINCT order_id) AS orders
FROM (UNPIVOT junk ON COLUMNS(* EXCLUDE (order_id)) INTO NAME column_name VALUE raw_value)
GROUP BY ALL
