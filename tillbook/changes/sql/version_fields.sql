-- All versions, each with its 21 order columns as a list of texts.
SELECT *, [UNPACK(COLUMNS(* EXCLUDE (update_id, load_date, changed_at))::VARCHAR)] AS fields
FROM ({{ changes/all_versions }})
