COLUMNS(lambda name: name NOT LIKE '%_value')
