round_even(round(profit / nullif(sales, 0) * 10000, 8), 0) / 10000 + 0 AS profit_margin,
(ship_date - order_date)::INTEGER AS order_to_ship_days,
year(order_date)::INTEGER AS order_year,
month(order_date)::INTEGER AS order_month,
quarter(order_date)::INTEGER AS order_quarter,
strftime(order_date, '%b %Y') AS order_month_name,
round_even(round(sales / nullif(quantity, 0) * 100, 6), 0) / 100 + 0 AS revenue_per_unit
