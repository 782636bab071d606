WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM order_lines
), stated AS (
    UNPIVOT (SELECT 'order' AS entity, order_id AS entity_id, * FROM texts)
    ON order_date, ship_date, ship_mode, customer_id, country, city, state, postal_code, region
), all_stated AS (
    FROM stated
    UNION ALL BY NAME
    (UNPIVOT (SELECT 'customer' AS entity, customer_id AS entity_id, * FROM texts)
     ON customer_name, segment)
    UNION ALL BY NAME
    (UNPIVOT (SELECT 'product' AS entity, product_id AS entity_id, * FROM texts)
     ON product_name, sub_category, category)
), counted AS (
    SELECT entity, entity_id, name AS attribute, value, count(*) AS n
    FROM all_stated
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
)
SELECT entity, entity_id, attribute,
       count(*) AS distinct_values,
       sum(n)::BIGINT AS lines,
       first(value ORDER BY n DESC, value) AS commonest_value,
       max(n) AS commonest_lines
FROM counted
GROUP BY ALL
HAVING count(*) > 1
