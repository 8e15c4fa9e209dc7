SELECT * REPLACE (
    coalesce(category_id, 0) AS category_id,
    coalesce(category_code, '') AS category_code,
    coalesce(brand, '') AS brand,
    coalesce(price, 0) AS price,
    coalesce(user_id, 0) AS user_id,
    coalesce(user_session, '') AS user_session
)
FROM raw_events
