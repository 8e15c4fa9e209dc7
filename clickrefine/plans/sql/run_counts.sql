-- The run metrics without the elapsed time.
WITH arrivals AS (SELECT *, [1, 2, 4][${delivery}] AS batch FROM raw_events),
batches AS (${rows_above_earlier_batches}),
kept AS (
    SELECT batch
    FROM batches
    WHERE ${is_valid}
    QUALIFY count(*) OVER (PARTITION BY batch, coalesce(user_session, '')) <= 5000
)
SELECT run_no::INTEGER AS run_no,
       CASE WHEN run_no IN (1, 5) THEN 'replace_entire_table' ELSE 'append' END AS write_mode,
       (SELECT count(*) FROM batches WHERE batch = run_no) AS rows_read,
       (SELECT count(*) FROM kept WHERE batch = run_no) AS rows_written,
       (SELECT count(*) FROM kept WHERE batch <= run_no) AS silver_rows,
       (SELECT max(event_time) FROM batches WHERE batch <= run_no) AS hwm
FROM generate_series(1, 5) runs(run_no)
