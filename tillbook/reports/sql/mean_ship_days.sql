round(CAST(avg(ship_date - order_date) AS DECIMAL(38, 11)), 1)::DOUBLE
