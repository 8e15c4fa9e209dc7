WITH judged AS (
    SELECT event_time::DATE AS event_date,
           event_time > coalesce(hwm_before, '-infinity') AS on_time,
           count(*) OVER (PARTITION BY coalesce(user_session, '')) <= 5000 AS by_full,
           on_time AND count(*) OVER (PARTITION BY coalesce(user_session, ''), load_no, on_time) <= 5000 AS by_runs
    FROM (${raw_with_marks})
    WHERE ${is_valid}
)
SELECT event_date,
       count(*) AS valid_rows,
       count(*) FILTER (by_full) AS full_rows,
       count(*) FILTER (by_runs) AS incremental_rows,
       count(*) FILTER (by_full AND NOT by_runs) AS only_full,
       count(*) FILTER (by_runs AND NOT by_full) AS only_incremental
FROM judged
GROUP BY event_date
