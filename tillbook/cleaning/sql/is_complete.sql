(order_id IS NOT NULL AND sales IS NOT NULL AND profit IS NOT NULL AND quantity IS NOT NULL)
