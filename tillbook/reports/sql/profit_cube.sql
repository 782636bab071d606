SELECT coalesce(nullif(concat_ws(',',
           if(grouping(order_year) = 0, 'order_year', NULL),
           if(grouping(region) = 0, 'region', NULL),
           if(grouping(segment) = 0, 'segment', NULL),
           if(grouping(category) = 0, 'category', NULL)
       ), ''), 'total') AS grouped_by,
       order_year, region, segment, category,
       count(*) AS lines,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       sum(sales)::DOUBLE AS revenue,
       sum(profit)::DOUBLE AS profit,
       {{ reports/margin_pct }} AS profit_margin_pct,
       {{ reports/mean_discount_pct }} AS avg_discount_pct
FROM ({{ plans/loaded_lines }})
GROUP BY CUBE (order_year, region, segment, category)
HAVING count(*) > 0
