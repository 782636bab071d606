-- The table holds exactly what the extract does.
{{ plans/csv_scan_cleaned }}
