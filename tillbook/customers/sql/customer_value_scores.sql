WITH buyers AS (
    SELECT customer_id, max(order_date) AS last_day, count(DISTINCT order_id) AS orders,
           coalesce(sum(sales), 0) AS sold, coalesce(sum(profit), 0) AS earned,
           count(*) OVER () AS n
    FROM order_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, segment,
       (max(last_day) OVER () - last_day)::INTEGER AS recency_days,
       orders, sold::DOUBLE AS revenue, earned::DOUBLE AS profit,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY sold) - 1) // n)::INTEGER AS revenue_score
FROM buyers LEFT JOIN customer_accounts USING (customer_id)
