-- The rows of `raw` with missing markers as nulls, and beside each date and number its value.
WITH spelled AS (
    SELECT *,
           regexp_extract(COLUMNS('.*_date'), '^ *(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d) *$', 1)
               AS "\0_text",
           regexp_extract(COLUMNS('^(row_id|sales|quantity|discount|profit)$'),
                          '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS "\0_text"
    FROM ({{ cleaning/text_fields }})
)
SELECT COLUMNS(lambda name: name NOT LIKE '%_text'),
       try_strptime(order_date_text, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS order_date_value,
       try_strptime(ship_date_text, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS ship_date_value,
       if(try_cast(row_id_text AS DECIMAL(38, 18)) % 1 = 0, try_cast(row_id_text AS BIGINT), NULL)
           AS row_id_value,
       if(try_cast(quantity_text AS DECIMAL(38, 18)) % 1 = 0,
          try_cast(quantity_text AS BIGINT), NULL)
           AS quantity_value,
       try_cast(sales_text AS DECIMAL(18, 2)) AS sales_value,
       try_cast(discount_text AS DECIMAL(9, 4)) AS discount_value,
       try_cast(profit_text AS DECIMAL(18, 2)) AS profit_value
FROM spelled
