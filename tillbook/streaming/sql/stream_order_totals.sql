SELECT order_id,
       count(*) AS lines,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sales), 0)::DOUBLE AS revenue,
       coalesce(sum(profit), 0)::DOUBLE AS profit,
       coalesce(sum(profit), 0) < 0 AS is_loss,
       max(changed_at) AS last_changed_at
FROM (
    FROM line_updates
    QUALIFY row_number() OVER (PARTITION BY row_id {{ changes/newest_first }}) = 1
)
GROUP BY ALL
