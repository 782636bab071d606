round(CAST(100 * sum(profit) / nullif(sum(sales), 0) AS DECIMAL(38, 11)), 2)::DOUBLE
