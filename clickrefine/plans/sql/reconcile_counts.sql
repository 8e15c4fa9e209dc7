SELECT stage, (SELECT count(*) FROM raw_events) AS source_rows, target_rows,
       (SELECT count(*) FROM raw_events) - target_rows AS difference
FROM (SELECT 'before' AS stage, NULL AS target_rows
      UNION ALL
      SELECT 'after', count(*) FROM (${silver_events}))
