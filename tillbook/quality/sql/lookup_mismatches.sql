SELECT row_id, 'unknown_customer' AS problem, customer_id AS found, NULL::VARCHAR AS expected
FROM order_lines ANTI JOIN customer_accounts USING (customer_id) WHERE customer_id IS NOT NULL
UNION
SELECT row_id, 'unknown_product', product_id, NULL
FROM order_lines ANTI JOIN product_catalog USING (product_id) WHERE product_id IS NOT NULL
UNION
SELECT row_id, 'unknown_ship_mode', ship_mode, NULL
FROM order_lines ANTI JOIN ship_modes USING (ship_mode) WHERE ship_mode IS NOT NULL
UNION
SELECT row_id, 'unknown_state', state, NULL
FROM order_lines ANTI JOIN territories USING (state) WHERE state IS NOT NULL
UNION
SELECT row_id, 'wrong_category', line.category, listed.category
FROM order_lines AS line JOIN product_catalog AS listed USING (product_id)
WHERE line.category <> listed.category
UNION
SELECT row_id, 'wrong_sub_category', line.sub_category, listed.sub_category
FROM order_lines AS line JOIN product_catalog AS listed USING (product_id)
WHERE line.sub_category <> listed.sub_category
UNION
SELECT row_id, 'wrong_region', line.region, listed.region
FROM order_lines AS line JOIN territories AS listed USING (state)
WHERE line.region <> listed.region
