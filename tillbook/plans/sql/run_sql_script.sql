WITH years AS (
    SELECT year(order_date) AS order_year, count(DISTINCT order_id) AS orders, sum(profit) AS lost,
           row_number() OVER (ORDER BY year(order_date) NULLS FIRST) AS position
    FROM order_lines WHERE profit < 0 GROUP BY 1
), regions AS (
    SELECT region, count(*) AS lines, row_number() OVER (ORDER BY region NULLS FIRST) AS position
    FROM order_lines WHERE profit < 0 GROUP BY 1
)
SELECT 2 AS statement_number, position, 'order_year' AS column_name,
       NULL::VARCHAR AS text_value, order_year::DOUBLE AS number_value FROM years
UNION ALL SELECT 2, position, 'orders', NULL, orders FROM years
UNION ALL SELECT 2, position, 'profit', NULL, lost FROM years
UNION ALL SELECT 3, position, 'region', region, NULL FROM regions
UNION ALL SELECT 3, position, 'lines', NULL, lines FROM regions
UNION ALL SELECT 4, 1, 'note', 'all; -- lines', NULL
UNION ALL SELECT 4, 1, 'lines', NULL, count(*) FROM order_lines
