SELECT load_date, count(*) AS lines, count(DISTINCT row_id) AS distinct_lines,
       sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit, sum(quantity)::BIGINT AS units
FROM ({{ changes/current_lines }})
GROUP BY ALL
