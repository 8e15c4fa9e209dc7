WITH ${event_views}
SELECT user_id,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       count(*) AS events,
       count(DISTINCT nullif(user_session, '')) AS sessions,
       count(*) FILTER (kind = 'purchase') AS purchases,
       sum(paid) AS revenue
FROM valid
WHERE user_id > 0
GROUP BY user_id
