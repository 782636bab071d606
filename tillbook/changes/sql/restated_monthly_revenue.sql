-- The whole table is rebuilt as it stood just before and just after every load.
WITH moments AS (
    SELECT DISTINCT load_date AS day, is_after
    FROM line_updates, unnest([false, true]) AS sides(is_after)
), states AS (
    SELECT day, is_after, order_date, sales, profit
    FROM moments
    JOIN ({{ changes/all_versions }})
      ON load_date IS NULL OR load_date < day OR (is_after AND load_date = day)
    QUALIFY row_number() OVER (PARTITION BY day, is_after, row_id {{ changes/newest_first }}) = 1
)
SELECT day AS load_date,
       strftime(order_date, '%Y-%m') AS month_key,
       count(*) FILTER (is_after) AS lines,
       coalesce(sum(sales) FILTER (is_after), 0)::DOUBLE AS revenue,
       coalesce(sum(profit) FILTER (is_after), 0)::DOUBLE AS profit,
       coalesce(sum(if(is_after, sales, -sales)), 0)::DOUBLE AS revenue_change,
       coalesce(sum(if(is_after, profit, -profit)), 0)::DOUBLE AS profit_change
FROM states
GROUP BY ALL
