WITH ${event_views},
steps AS (
    SELECT kind,
           row_number() OVER in_order AS step_no,
           lead(kind, 1, 'end') OVER in_order AS next_kind,
           (epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time)) / 1e6 AS wait
    FROM refined
    WHERE user_session <> ''
    WINDOW in_order AS (PARTITION BY user_session
                        ORDER BY event_time, list_position(['view', 'cart', 'remove_from_cart', 'purchase'], kind))
),
moves AS (
    SELECT kind AS from_type, next_kind AS to_type, wait FROM steps
    UNION ALL SELECT 'start', kind, NULL FROM steps WHERE step_no = 1
)
SELECT from_type,
       to_type,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability,
       median(wait) AS median_seconds
FROM moves
GROUP BY from_type, to_type
