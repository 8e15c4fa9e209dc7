WITH ${event_views}
SELECT user_session, count(*) AS events, count(*) > 5000 AS over_cap FROM valid GROUP BY user_session
