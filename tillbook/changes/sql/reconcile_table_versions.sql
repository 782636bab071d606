WITH versions AS (
    {{ changes/version_fields }}
), earlier AS (
    SELECT row_id, fields AS fields_before, sales AS sales_before, profit AS profit_before
    FROM versions
    WHERE update_id IS NULL
), later AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY row_id {{ changes/newest_first }}) = 1
)
SELECT row_id,
       if(fields_before IS NULL, 'added', 'changed') AS change_type,
       if(fields_before IS NULL, NULL, {{ changes/differing_columns }}) AS changed_columns,
       (coalesce(sales, 0) - coalesce(sales_before, 0))::DOUBLE AS sales_change,
       (coalesce(profit, 0) - coalesce(profit_before, 0))::DOUBLE AS profit_change
FROM later LEFT JOIN earlier USING (row_id)
WHERE fields IS DISTINCT FROM fields_before
