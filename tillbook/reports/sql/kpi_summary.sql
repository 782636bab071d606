SELECT count(DISTINCT order_id) AS total_orders,
       count(*) AS total_line_items,
       sum(sales)::DOUBLE AS total_revenue,
       sum(profit)::DOUBLE AS total_profit,
       {{ reports/margin_pct }} AS overall_profit_margin_pct,
       {{ reports/mean_discount_pct }} AS avg_discount_pct,
       {{ reports/mean_ship_days }} AS avg_ship_days
FROM order_lines
