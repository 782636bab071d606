SELECT year(order_date)::INTEGER AS order_year,
       month(order_date)::INTEGER AS order_month,
       strftime(order_date, '%b %Y') AS order_month_name,
       count(DISTINCT order_id) AS orders,
       sum(sales)::DOUBLE AS monthly_revenue,
       sum(profit)::DOUBLE AS monthly_profit,
       {{ reports/margin_pct }} AS profit_margin_pct
FROM order_lines
GROUP BY ALL
ORDER BY order_year NULLS FIRST, order_month
