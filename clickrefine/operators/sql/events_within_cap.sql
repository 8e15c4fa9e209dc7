SELECT *
FROM raw_events
WHERE ${is_valid}
QUALIFY count(*) OVER (PARTITION BY coalesce(user_session, '')) <= 5000
