-- The order lines as they come back from CSV, where empty text cannot be told from null.
SELECT row_id, nullif(order_id, '') AS order_id, order_date, ship_date,
       nullif(COLUMNS(* EXCLUDE (row_id, order_id, order_date, ship_date,
                                 sales, quantity, discount, profit)), ''),
       sales, quantity, discount, profit
FROM order_lines
