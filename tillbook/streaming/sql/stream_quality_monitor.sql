WITH judged AS (
    SELECT load_date,
           7 - len(list_filter([UNPACK(COLUMNS([{{ quality/critical_column_names }}])::VARCHAR)],
                               lambda cell: cell <> '')) AS blanks,
           {{ cleaning/derived_columns }}
    FROM line_updates
)
SELECT load_date, check_name,
       count(*) AS rows_checked,
       if(check_name = 'not_null', sum(blanks), count(*) FILTER (abs(profit_margin) > 1.05))::BIGINT
           AS violations,
       violations = 0 AS passed
FROM judged, unnest(['not_null', 'margin_range']) AS checks(check_name)
GROUP BY 1, 2
