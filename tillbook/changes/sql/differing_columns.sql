array_to_string(
    list_filter([{{ cleaning/order_column_names }}],
                lambda name, i: fields[i] IS DISTINCT FROM fields_before[i]), ',')
