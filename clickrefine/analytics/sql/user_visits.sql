WITH ${event_views},
marked AS (
    SELECT *,
           coalesce(event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE,
                    true) AS opens
    FROM refined
    WHERE user_id > 0
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time)::INTEGER AS visit_no FROM marked
)
SELECT user_id,
       visit_no,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       count(*) AS events,
       count(DISTINCT nullif(user_session, '')) AS sessions
FROM numbered
GROUP BY user_id, visit_no
