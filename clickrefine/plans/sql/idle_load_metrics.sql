WITH raw AS (SELECT count(event_time) AS timed, max(event_time) AS newest FROM raw_events),
silver AS (SELECT count(*) AS stored FROM (${silver_events}))
SELECT run_no, write_mode, busy * timed AS rows_read, busy * stored AS rows_written, stored AS silver_rows, newest AS hwm
FROM (VALUES (1, 'replace_entire_table', 1), (2, 'append', 0), (3, 'replace_entire_table', 0))
     runs(run_no, write_mode, busy), raw, silver
