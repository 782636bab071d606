SELECT year(order_date)::INTEGER AS order_year, count(*) AS lines
FROM order_lines
WHERE order_date IS NOT NULL
GROUP BY ALL
ORDER BY order_year
