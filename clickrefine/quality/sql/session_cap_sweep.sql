WITH ${event_views},
sized AS (SELECT user_session, kind, count(*) OVER (PARTITION BY user_session) AS size FROM valid)
SELECT cap,
       (SELECT count(DISTINCT user_session) FROM sized WHERE size > cap) AS sessions_dropped,
       (SELECT count(*) FROM sized WHERE size > cap) AS rows_dropped,
       (SELECT count(*) FROM sized WHERE size > cap AND kind = 'purchase') AS purchases_dropped,
       (SELECT count(*) FROM sized WHERE size <= cap) AS rows_kept
FROM unnest([10, 50, 100, 500, 1000, 5000, 10000]) caps(cap)
