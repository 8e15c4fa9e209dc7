WITH mark AS (SELECT hwm_value FROM hwm_store WHERE hwm_name = 'events_hwm' ORDER BY batch_id DESC LIMIT 1)
SELECT * FROM raw_events WHERE (FROM mark) IS NULL OR event_time > (FROM mark)
