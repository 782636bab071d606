SELECT segment, sum(sales)::DOUBLE AS total_revenue
FROM order_lines
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, segment NULLS FIRST
