SELECT product_name, sub_category, category,
       sum(sales)::DOUBLE AS total_revenue,
       sum(profit)::DOUBLE AS total_profit,
       {{ reports/margin_pct }} AS profit_margin_pct,
       sum(quantity)::BIGINT AS units_sold
FROM order_lines
GROUP BY ALL
ORDER BY total_profit DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 10
