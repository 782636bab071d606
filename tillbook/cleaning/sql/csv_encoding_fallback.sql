SELECT * EXCLUDE (text),
       length(text) AS characters,
       length(regexp_replace(text, '[\x00-\x7f]+', '', 'g')) AS non_ascii_characters,
       sha256(text) AS text_sha256
FROM ({{ cleaning/file_texts }})
