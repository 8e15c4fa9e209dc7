SELECT * FROM raw_events WHERE lower(event_type) IN ('view', 'cart', 'remove_from_cart', 'purchase')
