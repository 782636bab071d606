WITH margins AS (
    SELECT DISTINCT row_id, category, sub_category, round(10000 * profit_margin) AS points
    FROM ({{ plans/loaded_lines }})
), fenced AS (
    SELECT *, quantile_cont(points, 0.25) OVER goods AS low,
              quantile_cont(points, 0.75) OVER goods AS high
    FROM margins
    WINDOW goods AS (PARTITION BY category, sub_category)
)
SELECT row_id, category, sub_category,
       points / 10000 AS profit_margin, low / 10000 AS q1, high / 10000 AS q3,
       if(points < low, 'low', 'high') AS side
FROM fenced
WHERE points NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
