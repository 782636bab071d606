WITH blanks AS (
    SELECT sales AS amount,
           coalesce(COLUMNS([{{ quality/critical_column_names }}])::VARCHAR, '') = ''
    FROM order_lines
), found AS (
    FROM (UNPIVOT blanks ON COLUMNS(* EXCLUDE (amount)) INTO NAME column_name VALUE is_blank)
    WHERE is_blank
)
SELECT column_name,
       count(is_blank) AS violations,
       count(is_blank) = 0 AS passed,
       coalesce(sum(amount), 0)::DOUBLE AS revenue_affected
FROM unnest([{{ quality/critical_column_names }}]) AS critical(column_name)
LEFT JOIN found USING (column_name)
GROUP BY ALL
