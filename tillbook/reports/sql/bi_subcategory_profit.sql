SELECT sub_category, category, sum(profit)::DOUBLE AS total_profit
FROM order_lines
GROUP BY ALL
ORDER BY total_profit DESC NULLS LAST, sub_category NULLS FIRST, category NULLS FIRST
