SELECT segment,
       sum(sales)::DOUBLE AS total_revenue,
       round(CAST(100 * sum(sales) / nullif(sum(sum(sales)) OVER (), 0) AS DECIMAL(38, 11)), 2)
           ::DOUBLE AS revenue_share_pct
FROM order_lines
WHERE year(order_date) IN (2021, 2022)
GROUP BY segment
