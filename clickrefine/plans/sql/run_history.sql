WITH arrivals AS (SELECT *, CASE WHEN load_no <= 28 THEN 1 ELSE 3 END AS batch FROM raw_events),
batches AS (${rows_above_earlier_batches}),
kept AS (
    SELECT batch
    FROM batches
    WHERE ${is_valid}
    QUALIFY count(*) OVER (PARTITION BY batch, coalesce(user_session, '')) <= 5000
)
SELECT run_no,
       'success' AS status,
       NULL AS error,
       write_mode,
       (SELECT count(*) FROM batches WHERE batch = run_no) AS rows_read,
       (SELECT count(*) FROM kept WHERE batch = run_no) AS rows_written
FROM (VALUES (1, 'replace_entire_table'), (3, 'append')) runs(run_no, write_mode)
UNION ALL
SELECT 2, 'failed', 'DrillStop: stopped before saving the mark', NULL, NULL, NULL
