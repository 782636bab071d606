WITH joined AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM order_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM joined GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       round(CAST(100 * active_customers / cohort_customers AS DECIMAL(38, 11)), 2)::DOUBLE
           AS retention_pct,
       sum(sales)::DOUBLE AS revenue
FROM joined JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
