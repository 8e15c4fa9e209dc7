SELECT *,
       event_time::DATE AS event_date,
       hour(event_time)::INTEGER AS event_hour,
       (dayofweek(event_time) + 1)::INTEGER AS day_of_week
FROM raw_events
