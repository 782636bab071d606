SELECT region,
       count(DISTINCT order_id) AS total_orders,
       sum(sales)::DOUBLE AS total_revenue,
       sum(profit)::DOUBLE AS total_profit,
       {{ reports/margin_pct }} AS profit_margin_pct,
       {{ reports/mean_discount_pct }} AS avg_discount_pct
FROM order_lines
GROUP BY ALL
ORDER BY total_profit DESC NULLS LAST, region NULLS FIRST
