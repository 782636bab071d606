row_id_value AS row_id, sales_value AS sales, quantity_value AS quantity,
discount_value AS discount, profit_value AS profit
