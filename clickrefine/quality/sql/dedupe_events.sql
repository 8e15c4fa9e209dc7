SELECT ${raw_columns}, count(*) AS copies, min(load_no) AS first_load, max(load_no) AS last_load
FROM raw_events
GROUP BY ALL
