WITH loaded AS ({{ cleaning/parse_dates }}), kept AS ({{ cleaning/drop_exact_duplicates }})
SELECT 'rows_loaded' AS metric, count(*) AS value FROM loaded
UNION ALL SELECT 'missing_order_date', count(*) FROM loaded WHERE order_date IS NULL
UNION ALL SELECT 'missing_ship_date', count(*) FROM loaded WHERE ship_date IS NULL
UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM loaded) - count(*) FROM kept
UNION ALL SELECT 'rows_dropped', count(*) FROM kept WHERE NOT {{ cleaning/is_complete }}
UNION ALL SELECT 'rows_saved', count(*) FROM kept WHERE {{ cleaning/is_complete }}
