-- Every data field of the usable files under its column's name, null if it is missing.
WITH raw AS (SELECT COLUMNS(*)::VARCHAR FROM ({{ cleaning/file_fields }}) WHERE record > 1),
     data AS (
         SELECT file_id::BIGINT AS file_id, position::INTEGER AS position, record, field
         FROM ({{ cleaning/text_fields }})
     )
SELECT * FROM data JOIN ({{ cleaning/usable_headers }}) USING (file_id, position)
