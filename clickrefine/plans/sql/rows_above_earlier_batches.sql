-- The rows of `arrivals` that a mark on event_time reads: those newer than all rows of smaller `batch`.
SELECT *
FROM arrivals
JOIN (SELECT batch, max(max(event_time)) OVER (ORDER BY batch ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS mark
      FROM arrivals
      GROUP BY batch) USING (batch)
WHERE event_time > coalesce(mark, '-infinity')
