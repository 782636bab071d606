SELECT order_year, region,
       row_number() OVER (
           PARTITION BY order_year, region
           ORDER BY sum(profit) DESC NULLS LAST,
                    product_name NULLS FIRST, sub_category NULLS FIRST, category NULLS FIRST
       )::INTEGER AS position,
       product_name, sub_category, category,
       sum(sales)::DOUBLE AS total_revenue,
       sum(profit)::DOUBLE AS total_profit,
       sum(quantity)::BIGINT AS units_sold
FROM ({{ plans/loaded_lines }})
WHERE order_date IS NOT NULL
GROUP BY order_year, region, product_name, sub_category, category
QUALIFY position <= 10
