WITH both_states AS (
    SELECT 'before' AS moment, * FROM (SELECT DISTINCT * FROM order_lines)
    UNION ALL BY NAME
    SELECT 'after' AS moment, * FROM ({{ changes/current_lines }})
)
SELECT year(order_date)::INTEGER AS order_year,
       bool_or(row_id IN (SELECT row_id FROM line_updates)) AS rewritten,
       count(*) FILTER (moment = 'before') AS lines_before,
       count(*) FILTER (moment = 'after') AS lines_after,
       coalesce(sum(sales) FILTER (moment = 'before'), 0)::DOUBLE AS revenue_before,
       coalesce(sum(sales) FILTER (moment = 'after'), 0)::DOUBLE AS revenue_after
FROM both_states
GROUP BY 1
