WITH sold AS (
    SELECT product_id, sales, quantity, revenue_per_unit
    FROM ({{ plans/loaded_lines }})
    WHERE sales > 0 AND quantity > 0
)
SELECT product_id, category, sub_category,
       count(sales) AS lines,
       min(revenue_per_unit) AS min_unit_revenue,
       median(revenue_per_unit) AS median_unit_revenue,
       max(revenue_per_unit) AS max_unit_revenue,
       sum(sales) / sum(quantity) AS avg_unit_revenue,
       avg_unit_revenue / (sum(sum(sales)) OVER peers / sum(sum(quantity)) OVER peers)
           AS price_index
FROM product_catalog LEFT JOIN sold USING (product_id)
GROUP BY 1, 2, 3
WINDOW peers AS (PARTITION BY category, sub_category)
