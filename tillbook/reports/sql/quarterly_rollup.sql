SELECT CASE grouping(order_year, order_quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year'
            ELSE 'total' END AS level,
       order_year, order_quarter,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       sum(sales)::DOUBLE AS revenue,
       sum(profit)::DOUBLE AS profit,
       {{ reports/margin_pct }} AS profit_margin_pct
FROM ({{ plans/loaded_lines }})
GROUP BY ROLLUP (order_year, order_quarter)
