-- `valid` holds all valid events and `refined` those within the session cap, both in silver's columns.
-- `kind` is the type in lower case, `amount` the price if it is usable, and `paid` the event's revenue.
valid AS (
    SELECT ${silver_columns},
           load_no,
           lower(event_type) AS kind,
           CASE WHEN isfinite(price) AND price > 0 THEN price END AS amount,
           coalesce(CASE WHEN kind = 'purchase' THEN amount END, 0) AS paid
    FROM raw_events
    WHERE ${is_valid}
),
refined AS (SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY user_session) <= 5000)
