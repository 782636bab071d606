WITH raw AS (FROM raw_order_lines)
SELECT order_year, order_month,
       count(*) AS lines,
       count(DISTINCT order_id) AS orders,
       sum(sales)::DOUBLE AS revenue,
       sum(profit)::DOUBLE AS profit,
       sum(quantity)::BIGINT AS units,
       {{ reports/mean_ship_days }} AS avg_ship_days,
       count(*) FILTER (abs(profit_margin) > 1.05) AS margin_violations
FROM (SELECT *, {{ cleaning/derived_columns }} FROM ({{ cleaning/cleaned_rows }}))
GROUP BY ALL
