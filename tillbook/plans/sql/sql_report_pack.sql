SELECT 'kpi_summary' AS report, 1 AS position, NULL::VARCHAR AS label, total_revenue AS revenue,
       total_profit AS profit, overall_profit_margin_pct AS profit_margin_pct
FROM ({{ reports/kpi_summary }})
UNION ALL
SELECT 'monthly_trend', row_number() OVER ()::INTEGER, order_month_name,
       monthly_revenue, monthly_profit, profit_margin_pct
FROM ({{ reports/monthly_trend }})
UNION ALL
SELECT 'top_products_by_profit', row_number() OVER ()::INTEGER, product_name,
       total_revenue, total_profit, profit_margin_pct
FROM ({{ reports/top_products_by_profit }})
UNION ALL
SELECT 'region_performance', row_number() OVER ()::INTEGER, region,
       total_revenue, total_profit, profit_margin_pct
FROM ({{ reports/region_performance }})
UNION ALL
SELECT 'segment_analysis', row_number() OVER ()::INTEGER, segment,
       total_revenue, total_profit, profit_margin_pct
FROM ({{ reports/segment_analysis }})
UNION ALL
SELECT 'subcategory_profitability', row_number() OVER ()::INTEGER, sub_category,
       total_revenue, total_profit, profit_margin_pct
FROM ({{ reports/subcategory_profitability }})
