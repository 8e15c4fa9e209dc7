WITH ${event_views},
hours AS (
    SELECT event_date, event_hour, count(event_time) AS events
    FROM (SELECT event_date, unnest(range(24))::INTEGER AS event_hour FROM (SELECT DISTINCT event_date FROM refined))
    LEFT JOIN refined USING (event_date, event_hour)
    GROUP BY ALL
)
SELECT *,
       median(events) OVER (PARTITION BY event_hour) AS usual_events,
       CASE WHEN events > 3 * usual_events THEN 'spike' WHEN 3 * events < usual_events THEN 'drop' ELSE 'normal' END
           AS verdict
FROM hours
