-- Every field of every delivered file, unquoted. Record 1 is the header.
WITH records AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS record
    FROM (
        SELECT file_id, regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+') AS found
        FROM ({{ cleaning/file_texts }})
    )
), fields AS (
    SELECT file_id, record, unnest(found) AS field, generate_subscripts(found, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1) AS found FROM records
    )
)
SELECT file_id, record, position::INTEGER AS position,
       if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS field
FROM fields
