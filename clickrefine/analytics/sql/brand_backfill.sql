WITH unbranded AS (FROM raw_events WHERE ${is_valid} AND coalesce(brand, '') = ''),
branded AS (
    SELECT product_id, event_time AS source_time, max(brand) AS brand
    FROM raw_events
    WHERE ${is_valid} AND brand <> ''
    GROUP BY product_id, event_time
)
SELECT event_time, unbranded.product_id, user_session, coalesce(branded.brand, '') AS brand, source_time
FROM unbranded ASOF LEFT JOIN branded ON unbranded.product_id = branded.product_id AND event_time >= source_time
