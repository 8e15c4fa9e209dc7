WITH marks AS (
    SELECT *
    FROM hwm_store
    WHERE hwm_expression = 'event_time'
    QUALIFY row_number() OVER (PARTITION BY hwm_name ORDER BY batch_id DESC) = 1
)
SELECT hwm_name,
       hwm_value,
       count(event_time) AS pending_rows,
       count(DISTINCT event_time::DATE) AS pending_dates,
       coalesce(max(event_time), hwm_value) AS next_hwm
FROM marks LEFT JOIN raw_events ON event_time > coalesce(hwm_value, '-infinity')
GROUP BY hwm_name, hwm_value
