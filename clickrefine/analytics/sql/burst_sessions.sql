WITH ${event_views},
bursts AS (
    SELECT user_session,
           event_time,
           count(*) OVER (PARTITION BY user_session ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING) AS burst
    FROM valid
    WHERE user_session <> ''
)
SELECT user_session,
       max(burst) AS peak_events,
       first(event_time ORDER BY burst DESC, event_time) AS peak_at,
       count(*) AS events,
       count(*) > 5000 AS over_cap
FROM bursts
GROUP BY user_session
HAVING max(burst) >= 20
