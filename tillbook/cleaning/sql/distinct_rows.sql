-- One of each set of equal rows of `raw`. Numbers compare by value, junk by its text.
SELECT DISTINCT * REPLACE (
           coalesce(row_id_value::VARCHAR, row_id) AS row_id,
           coalesce(sales_value::VARCHAR, sales) AS sales,
           coalesce(quantity_value::VARCHAR, quantity) AS quantity,
           coalesce(discount_value::VARCHAR, discount) AS discount,
           coalesce(profit_value::VARCHAR, profit) AS profit
       )
FROM ({{ cleaning/dated_rows }})
