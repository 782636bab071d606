WITH spells AS (
    SELECT region, order_date, ship_date, count(*) AS lines, sum(sales) AS sold
    FROM order_lines
    WHERE order_date IS NOT NULL AND (ship_date IS NULL OR ship_date >= order_date)
    GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM spells
), daily AS (
    SELECT *, order_date <= day AND (ship_date IS NULL OR ship_date > day) AS is_open
    FROM spells, days
)
SELECT region, day,
       coalesce(sum(lines) FILTER (order_date = day), 0)::BIGINT AS ordered_lines,
       coalesce(sum(lines) FILTER (ship_date = day), 0)::BIGINT AS shipped_lines,
       coalesce(sum(lines) FILTER (is_open), 0)::BIGINT AS open_lines,
       coalesce(sum(sold) FILTER (is_open), 0)::DOUBLE AS open_revenue
FROM daily
GROUP BY ALL
