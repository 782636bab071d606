SELECT panel,
       CASE panel WHEN 'month' THEN strftime(order_date, '%Y-%m')
                  WHEN 'sub_category' THEN sub_category
                  WHEN 'segment' THEN segment END AS item,
       count(*) AS lines,
       sum(sales)::DOUBLE AS revenue,
       sum(profit)::DOUBLE AS profit,
       {{ reports/margin_pct }} AS profit_margin_pct,
       {{ reports/mean_ship_days }} AS avg_ship_days
FROM (SELECT DISTINCT * FROM order_lines),
     unnest(['kpi', 'month', 'sub_category', 'segment']) AS panels(panel)
GROUP BY ALL
