WITH RECURSIVE ${event_views},
views AS (
    SELECT DISTINCT user_session, event_time, top_category
    FROM refined
    WHERE kind = 'view' AND user_session <> '' AND top_category <> ''
),
-- Each sequence that a session contains, with the earliest time at which it is complete.
contained AS (
    SELECT user_session, top_category AS categories, 1 AS steps, min(event_time) AS complete_at FROM views GROUP BY ALL
    UNION ALL
    SELECT user_session, categories || '.' || top_category, steps + 1, min(event_time)
    FROM contained JOIN views USING (user_session)
    WHERE steps < 4 AND event_time > complete_at
    GROUP BY ALL
),
total AS (SELECT count(DISTINCT user_session) FROM views)
SELECT categories, count(*) AS sessions, count(*) / (FROM total) AS support
FROM contained
WHERE steps >= 2
GROUP BY categories
HAVING 100 * count(*) >= (FROM total)
