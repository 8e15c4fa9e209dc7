SELECT * FROM raw_events WHERE product_id IS NOT NULL
