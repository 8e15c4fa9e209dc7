SELECT load_no,
       hwm_before,
       greatest(hwm_before, max(event_time)) AS hwm_after,
       count(*) FILTER (event_time > coalesce(hwm_before, '-infinity')) AS rows_read,
       count(*) FILTER (event_time <= hwm_before) AS rows_missed,
       count(*) FILTER (event_time IS NULL) AS rows_untimed,
       max(epoch_us(hwm_before) - epoch_us(event_time)) FILTER (event_time <= hwm_before) / 1e6 AS max_lag_seconds
FROM (${raw_with_marks})
GROUP BY load_no, hwm_before
