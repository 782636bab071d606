SELECT order_year, order_quarter, ship_mode,
       count(DISTINCT order_id) AS orders,
       sum(sales)::DOUBLE AS revenue,
       sum(profit)::DOUBLE AS profit,
       {{ reports/mean_ship_days }} AS avg_ship_days
FROM ({{ plans/loaded_lines }})
WHERE order_year >= 2021 AND discount >= 0.2
GROUP BY ALL
