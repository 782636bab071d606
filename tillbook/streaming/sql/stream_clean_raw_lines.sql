-- The stream ends with the lines that cleaning everything at once gives.
{{ plans/csv_sink_cleaned }}
