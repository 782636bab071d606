-- Each delivered file, decoded.
SELECT file_id, file_name,
       if(utf8 IS NULL, 'latin-1', 'utf-8') AS encoding,
       coalesce(starts_with(utf8, chr(65279)), false) AS had_bom,
       octet_length(content) AS size_bytes,
       coalesce(
           regexp_replace(utf8, '^\x{FEFF}', ''),
           array_to_string(
               list_transform(regexp_extract_all(hex(content), '..'),
                              lambda byte: chr(('0x' || byte)::INTEGER)), '')
       ) AS text
FROM (SELECT *, try(decode(content)) AS utf8 FROM export_files)
