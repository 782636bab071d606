WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, postal_code,
           regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name
    FROM order_lines
    WHERE customer_id IS NOT NULL AND name <> '' AND postal_code <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM addresses AS a JOIN addresses AS b USING (name, postal_code)
), revenues AS (
    SELECT customer_id, coalesce(sum(sales), 0) AS sold
    FROM order_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), reach AS (
    SELECT customer_id, customer_id AS reached FROM revenues
    UNION
    SELECT customer_id, other FROM reach JOIN links ON reached = one
), buyers AS (
    SELECT customer_id, min(reached) AS buyer_id, count(*) AS accounts FROM reach GROUP BY ALL
)
SELECT buyers.*, sum(sold) OVER (PARTITION BY buyer_id)::DOUBLE AS buyer_revenue
FROM buyers JOIN revenues USING (customer_id)
