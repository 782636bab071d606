WITH lines AS (SELECT DISTINCT * FROM order_lines),
     sold AS (FROM lines WHERE sales > 0 AND quantity > 0),
     matched AS (
         SELECT back.row_id, back.category, back.sub_category,
                -back.quantity AS returned_units, -back.sales::DOUBLE AS refund,
                sold.row_id AS sale_row_id,
                (back.order_date - sold.order_date)::INTEGER AS days_to_return
         FROM lines AS back LEFT JOIN sold
           ON sold.customer_id = back.customer_id AND sold.product_id = back.product_id
          AND (sold.order_date < back.order_date
               OR sold.order_date = back.order_date AND sold.row_id < back.row_id)
         WHERE back.sales < 0 AND back.quantity < 0
         QUALIFY row_number() OVER (
             PARTITION BY back.row_id ORDER BY sold.order_date DESC, sold.row_id DESC) = 1
     ),
     units AS (SELECT category, sub_category, sum(quantity) AS units FROM sold GROUP BY ALL)
SELECT matched.*,
       100 * sum(returned_units) OVER goods / units AS return_rate_pct,
       100 * sum(if(sale_row_id IS NULL, 0, returned_units)) OVER goods / units AS matched_rate_pct
FROM matched LEFT JOIN units
  ON matched.category IS NOT DISTINCT FROM units.category
 AND matched.sub_category IS NOT DISTINCT FROM units.sub_category
WINDOW goods AS (PARTITION BY matched.category, matched.sub_category)
