WITH ${event_views}
SELECT event_date,
       count(*) AS events,
       count(*) FILTER (kind = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (user_id > 0) AS users,
       count(DISTINCT user_id) FILTER (user_id > 0 AND kind = 'purchase') AS buyers,
       count(DISTINCT user_session) FILTER (user_session <> '') AS sessions,
       count(DISTINCT user_session) FILTER (user_session <> '' AND kind = 'purchase') AS buying_sessions,
       buying_sessions / nullif(sessions, 0) AS conversion_rate,
       sum(paid) AS revenue,
       sum(sum(paid)) OVER (ORDER BY event_date) AS revenue_to_date
FROM refined
GROUP BY event_date
