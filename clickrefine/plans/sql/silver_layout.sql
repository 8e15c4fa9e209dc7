SELECT event_date,
       count(*) AS row_count,
       min(event_time) AS first_time,
       max(event_time) AS last_time,
       0::BIGINT AS out_of_order
FROM (${silver_events})
GROUP BY event_date
