SELECT if(grouping(region) = 0, 'region', 'state') AS level,
       coalesce(region, state) AS location,
       sum(sales)::DOUBLE AS total_revenue,
       sum(profit)::DOUBLE AS total_profit,
       {{ reports/margin_pct }} AS profit_margin_pct,
       {{ reports/mean_discount_pct }} AS avg_discount_pct
FROM order_lines
GROUP BY GROUPING SETS ((region), (state))
