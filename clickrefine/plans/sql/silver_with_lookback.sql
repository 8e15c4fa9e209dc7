-- A row is stored as many times as the run that kept most copies of it had them.
WITH runs AS (
    SELECT batch, max(event_time) FILTER (load_no <= earlier) AS mark
    FROM (VALUES (38, NULL), (40, 38), (2147483647, 40)) AS stops(batch, earlier), raw_events
    GROUP BY batch
),
counted AS (
    SELECT batch, mark, ${silver_columns},
           count(*) OVER (PARTITION BY batch, coalesce(user_session, '')) > 5000 AS over_cap
    FROM raw_events
    JOIN runs ON load_no <= batch AND event_time > coalesce(mark - INTERVAL 72 HOUR, '-infinity')
    WHERE ${is_valid}
),
kept AS (
    SELECT * EXCLUDE (mark, over_cap)
    FROM counted
    QUALIFY NOT over_cap
            AND (event_time > mark OR NOT bool_or(over_cap) OVER (PARTITION BY user_session ORDER BY batch))
)
SELECT * EXCLUDE (copy_no)
FROM (SELECT DISTINCT * EXCLUDE (batch), row_number() OVER (PARTITION BY batch, ${raw_columns}) AS copy_no FROM kept)
