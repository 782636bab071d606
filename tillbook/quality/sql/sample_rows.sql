SELECT order_id, category, sales, profit, profit_margin, order_to_ship_days, order_year,
       order_quarter
FROM ({{ plans/table_full_refresh }})
ORDER BY row_id
LIMIT 5
