-- Each order line and each update once. An original line has no update id, time or load.
SELECT DISTINCT * FROM order_lines
UNION ALL BY NAME
SELECT DISTINCT * FROM line_updates
