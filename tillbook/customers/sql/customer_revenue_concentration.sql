WITH buyers AS (
    SELECT customer_id, coalesce(sum(sales), 0) AS sold
    FROM order_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id,
       sold::DOUBLE AS revenue,
       row_number() OVER best_first AS position,
       sum(sold) OVER best_first::DOUBLE AS cumulative_revenue,
       round(CAST(100 * sum(sold) OVER best_first / nullif(sum(sold) OVER (), 0)
                  AS DECIMAL(38, 11)), 2)::DOUBLE AS cumulative_share_pct
FROM buyers
WINDOW best_first AS (ORDER BY sold DESC, customer_id)
