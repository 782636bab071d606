WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM items
), sets AS (
    SELECT [product_id] AS members, list(order_id) AS holders, n
    FROM items, baskets
    GROUP BY product_id, n
    HAVING count(*) >= greatest(5, n / 1000)
    UNION ALL
    SELECT list_append(members, product_id), list(order_id), n
    FROM (SELECT members, unnest(holders) AS order_id, n FROM sets) JOIN items USING (order_id)
    WHERE product_id > members[-1]
    GROUP BY members, product_id, n
    HAVING count(*) >= greatest(5, n / 1000)
)
SELECT array_to_string(members, ',') AS products, len(members)::INTEGER AS set_size,
       len(holders) AS orders, len(holders) / n AS support
FROM sets
WHERE len(members) > 1
