WITH ${event_views}
SELECT coalesce(day_of_week, -1) AS day_of_week,
       coalesce(event_hour, -1) AS event_hour,
       coalesce(kind, 'all') AS event_type,
       count(*) AS events,
       count(DISTINCT user_id) FILTER (user_id > 0) AS users,
       count(DISTINCT user_session) FILTER (user_session <> '') AS sessions
FROM refined
GROUP BY CUBE (refined.day_of_week, refined.event_hour, kind)
HAVING count(*) > 0
