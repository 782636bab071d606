WITH dated AS (
    FROM order_lines WHERE order_date IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM dated
), covered AS (
    SELECT segment, order_date + age::INTEGER AS day, age, sales, customer_id
    FROM dated, range(30) AS ages(age)
    UNION ALL BY NAME
    FROM (SELECT DISTINCT segment FROM dated), days
)
SELECT segment, day,
       coalesce(sum(sales) FILTER (age = 0), 0)::DOUBLE AS revenue,
       coalesce(sum(sales), 0)::DOUBLE AS revenue_30d,
       count(DISTINCT customer_id) AS customers_30d
FROM covered SEMI JOIN days USING (day)
GROUP BY ALL
