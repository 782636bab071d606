SELECT {{ cleaning/amounts_as_doubles }}, {{ cleaning/derived_columns }}
FROM ({{ plans/lines_through_csv }})
