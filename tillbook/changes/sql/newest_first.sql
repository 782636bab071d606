ORDER BY changed_at DESC NULLS LAST, update_id DESC
