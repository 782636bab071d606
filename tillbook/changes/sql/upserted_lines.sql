-- The table after an upsert, without the time at which its rows were written.
SELECT {{ cleaning/amounts_as_doubles }}
FROM (
    SELECT * EXCLUDE (update_id, load_date, changed_at), {{ cleaning/derived_columns }},
           update_id AS source_update_id
    FROM ({{ changes/current_lines }})
)
