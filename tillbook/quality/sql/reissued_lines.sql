WITH matching AS (
    SELECT * EXCLUDE (row_id), list_sort(list(DISTINCT row_id)) AS ids FROM order_lines GROUP BY ALL
)
SELECT unnest(ids[2:]) AS row_id, ids[1] AS original_row_id, len(ids) AS copies,
       order_id, sales::DOUBLE AS sales, profit::DOUBLE AS profit
FROM matching
