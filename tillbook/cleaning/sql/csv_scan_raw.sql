SELECT * EXCLUDE (record) FROM ({{ cleaning/file_records }})
