-- Each raw row with the greatest time of all earlier loads.
SELECT *, max(event_time) OVER (ORDER BY load_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hwm_before
FROM raw_events
