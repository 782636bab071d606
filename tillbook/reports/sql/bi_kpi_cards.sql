SELECT round(sum(sales))::DOUBLE AS total_revenue,
       round(sum(profit))::DOUBLE AS total_profit,
       round(CAST(100 * sum(profit) / nullif(sum(sales), 0) AS DECIMAL(38, 11)), 1)::DOUBLE
           AS profit_margin_pct,
       {{ reports/mean_ship_days }} AS avg_ship_days
FROM order_lines
