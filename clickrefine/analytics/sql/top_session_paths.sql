WITH ${event_views},
turns AS (
    SELECT user_session, event_time, top_category
    FROM refined
    WHERE user_session <> '' AND top_category <> ''
    QUALIFY top_category IS DISTINCT FROM
            lag(top_category) OVER (PARTITION BY user_session ORDER BY event_time, top_category)
),
routes AS (
    SELECT string_agg(top_category, '>' ORDER BY event_time, top_category) AS route,
           user_session IN (SELECT user_session FROM refined WHERE kind = 'purchase') AS bought
    FROM turns
    GROUP BY user_session
)
SELECT row_number() OVER (ORDER BY count(*) DESC, route)::INTEGER AS rank_no,
       route,
       count(*) AS sessions,
       count(*) FILTER (bought) AS buying_sessions
FROM routes
GROUP BY route
QUALIFY rank_no <= 100
