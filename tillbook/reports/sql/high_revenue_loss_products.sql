SELECT product_name, sub_category, category,
       sum(sales)::DOUBLE AS revenue,
       sum(profit)::DOUBLE AS profit,
       {{ reports/margin_pct }} AS profit_margin_pct,
       {{ reports/mean_discount_pct }} AS avg_discount_pct,
       round(CAST(100 * any_value(category_discount) AS DECIMAL(38, 11)), 2)::DOUBLE
           AS category_discount_pct,
       count(*) FILTER (profit < 0) AS loss_lines
FROM (SELECT *, avg(discount) OVER (PARTITION BY category) AS category_discount FROM order_lines)
GROUP BY 1, 2, 3
QUALIFY sum(profit) < 0 AND sum(sales) > avg(sum(sales)) OVER (PARTITION BY category)
