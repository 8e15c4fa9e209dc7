SELECT (epoch_us(hwm_before) - epoch_us(event_time)) // 86400000000 AS days_late,
       count(*) AS events,
       count(*) FILTER (lower(event_type) = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (lower(event_type) = 'purchase' AND isfinite(price) AND price > 0), 0) AS revenue,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_recovered
FROM (${raw_with_marks})
WHERE ${is_valid} AND event_time <= hwm_before
GROUP BY days_late
