SELECT count(profit_margin) AS lines_checked,
       count(*) FILTER (abs(profit_margin) > 1.05) AS violations,
       violations = 0 AS passed,
       min(profit_margin) AS min_margin,
       max(profit_margin) AS max_margin,
       round_even(round(10000 * avg(profit_margin), 8), 0) / 10000 AS mean_margin
FROM ({{ plans/loaded_lines }})
