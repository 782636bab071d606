WITH panels AS (
    SELECT panel,
           CASE panel WHEN 'month' THEN strftime(order_date, '%Y-%m')
                      WHEN 'sub_category' THEN sub_category
                      ELSE segment END AS item,
           if(panel = 'month', strftime(order_date, '%b %Y'), NULL) AS label,
           sum(sales)::DOUBLE AS revenue,
           sum(profit)::DOUBLE AS profit
    FROM order_lines, unnest(['month', 'sub_category', 'segment']) AS charts(panel)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'kpi' AS panel,
           sum(sales)::DOUBLE AS revenue,
           sum(profit)::DOUBLE AS profit,
           {{ reports/margin_pct }} AS profit_margin_pct,
           {{ reports/mean_ship_days }} AS avg_ship_days
    FROM order_lines
)
SELECT panel, item, label,
       row_number() OVER (
           PARTITION BY panel
           ORDER BY CASE panel WHEN 'sub_category' THEN profit WHEN 'segment' THEN revenue END
                        DESC NULLS LAST,
                    item NULLS FIRST
       )::INTEGER AS position,
       revenue, profit, profit_margin_pct, avg_ship_days
FROM panels
