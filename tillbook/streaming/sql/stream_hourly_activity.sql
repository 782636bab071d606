SELECT date_trunc('hour', changed_at) AS hour_start, region,
       count(*) AS updates,
       count(*) FILTER (load_date - changed_at::DATE > 7) AS late_updates,
       sum(sales)::DOUBLE AS sales_touched
FROM (SELECT DISTINCT * FROM line_updates)
GROUP BY ALL
