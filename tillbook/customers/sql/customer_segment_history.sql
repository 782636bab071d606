WITH flagged AS (
    SELECT *, segment IS DISTINCT FROM lag(segment) OVER in_order AS starts_run
    FROM order_lines
    WHERE customer_id IS NOT NULL AND segment IS NOT NULL AND order_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_date, row_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER in_order AS version
    FROM flagged
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_date, row_id)
)
SELECT customer_id, version, segment,
       min(order_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       count(*) AS lines,
       sum(sales)::DOUBLE AS revenue
FROM numbered
GROUP BY 1, 2, 3
