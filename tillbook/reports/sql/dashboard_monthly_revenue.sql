SELECT strftime(order_date, '%Y-%m') AS month_key,
       strftime(order_date, '%b %Y') AS display_month,
       sum(sales)::DOUBLE AS monthly_revenue
FROM order_lines
GROUP BY ALL
ORDER BY month_key NULLS FIRST
