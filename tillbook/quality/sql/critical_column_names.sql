'order_id', 'sales', 'profit', 'quantity', 'category', 'region', 'segment'
