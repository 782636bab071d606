WITH products AS (
    SELECT category, sub_category, product_id, year(order_date) AS order_year,
           coalesce(sum(sales), 0) AS sold,
           coalesce(sum(sales) FILTER (sales > 0 AND quantity > 0), 0) AS priced,
           coalesce(sum(quantity) FILTER (sales > 0 AND quantity > 0), 0) AS units
    FROM order_lines WHERE order_date IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT coalesce(now.category, past.category) AS category,
           coalesce(now.sub_category, past.sub_category) AS sub_category,
           coalesce(now.order_year, past.order_year + 1)::INTEGER AS order_year,
           coalesce(sum(past.sold), 0) AS r0, coalesce(sum(now.sold), 0) AS r1,
           coalesce(sum(past.priced), 0) AS s0, coalesce(sum(now.priced), 0) AS s1,
           coalesce(sum(past.units), 0) AS q0, coalesce(sum(now.units), 0) AS q1,
           coalesce(fsum(now.priced - now.units * (past.priced / past.units))
                    FILTER (now.units > 0 AND past.units > 0), 0) AS price
    FROM products AS now FULL JOIN products AS past
      ON now.order_year = past.order_year + 1
     AND now.category IS NOT DISTINCT FROM past.category
     AND now.sub_category IS NOT DISTINCT FROM past.sub_category
     AND now.product_id IS NOT DISTINCT FROM past.product_id
    GROUP BY ALL
)
SELECT category, sub_category, order_year, r0::DOUBLE AS previous_revenue, r1::DOUBLE AS revenue,
       round(price, 6) AS price_effect,
       round(volume, 6) AS volume_effect,
       round(s1 - s0 - price - volume, 6) AS mix_effect,
       (r1 - s1 - r0 + s0)::DOUBLE AS other_effect
FROM (SELECT *, if(q0 = 0, s1, (q1 - q0) * (s0 / q0)) AS volume FROM years)
WHERE order_year > (SELECT min(order_year) FROM products)
  AND order_year <= (SELECT max(order_year) FROM products)
