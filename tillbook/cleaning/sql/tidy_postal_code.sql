regexp_replace(coalesce(postal_code, '0'), '^0*(\d+)(\.\d*)?$', '\1')
