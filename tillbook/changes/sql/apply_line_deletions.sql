SELECT {{ cleaning/amounts_as_doubles }}
FROM (
    SELECT * EXCLUDE (update_id, load_date, changed_at), update_id AS source_update_id
    FROM ({{ changes/current_lines }}) AS line
    WHERE NOT EXISTS (
        FROM line_deletions AS deletion
        WHERE deletion.row_id = line.row_id
          AND (line.changed_at IS NULL OR deletion.deleted_at >= line.changed_at)
    )
)
