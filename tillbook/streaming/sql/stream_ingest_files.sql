SELECT file_id,
       if(file_id IN (SELECT file_id FROM ({{ cleaning/usable_headers }})), 'loaded', 'rejected')
           AS status,
       encoding,
       count(record) AS records,
       count(record) FILTER (NOT {{ cleaning/is_complete }}) AS incomplete_records
FROM ({{ cleaning/file_texts }}) LEFT JOIN ({{ cleaning/file_records }}) USING (file_id)
GROUP BY file_id, encoding
