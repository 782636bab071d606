WITH measures AS (
    SELECT unnest(['sales', 'profit', 'discount', 'profit_margin', 'order_to_ship_days']) AS measure
), observed AS (
    UNPIVOT ({{ plans/table_full_refresh }})
    ON sales, profit, discount, profit_margin, order_to_ship_days
    INTO NAME measure VALUE x
), exact AS (
    SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM measures LEFT JOIN observed USING (measure)
    GROUP BY ALL
)
SELECT measure, value_count,
       round_even(round(1000 * COLUMNS(* EXCLUDE (measure, value_count)), 6), 0) / 1000
FROM exact
