-- One row per data record of the usable files, with the 21 order columns.
PIVOT ({{ cleaning/named_fields }})
ON column_name IN ({{ cleaning/order_column_names }})
USING any_value(field)
GROUP BY file_id, record
