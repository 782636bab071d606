SELECT ship_mode, region,
       count(*) AS lines,
       count(*) FILTER (days IS NULL) AS untimed_lines,
       count(*) FILTER (days < 0) AS negative_lines,
       {{ reports/mean_ship_days }} AS avg_days,
       quantile_disc(days, 0.5)::INTEGER AS median_days,
       quantile_disc(days, 0.9)::INTEGER AS p90_days,
       if(count(max_days) > 0, count(*) FILTER (days > max_days), NULL) AS late_lines
FROM (SELECT *, ship_date - order_date AS days FROM order_lines)
LEFT JOIN ship_modes USING (ship_mode)
GROUP BY ALL
