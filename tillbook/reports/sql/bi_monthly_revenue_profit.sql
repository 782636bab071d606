SELECT order_year, order_month,
       if(grouping(order_month) = 1, 'year', 'month') AS level,
       sum(sales)::DOUBLE AS revenue,
       sum(profit)::DOUBLE AS profit,
       coalesce(sum(profit) < 0, false) AS is_loss
FROM ({{ plans/loaded_lines }})
GROUP BY GROUPING SETS ((order_year), (order_year, order_month))
