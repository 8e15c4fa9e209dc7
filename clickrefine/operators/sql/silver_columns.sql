event_time,
event_type,
product_id,
coalesce(category_id, 0) AS category_id,
coalesce(category_code, '') AS category_code,
coalesce(string_split(category_code, '.')[1], '') AS top_category,
coalesce(string_split(category_code, '.')[2], '') AS sub_category,
coalesce(brand, '') AS brand,
coalesce(price, 0) AS price,
coalesce(user_id, 0) AS user_id,
coalesce(user_session, '') AS user_session,
event_time::DATE AS event_date,
hour(event_time)::INTEGER AS event_hour,
(dayofweek(event_time) + 1)::INTEGER AS day_of_week
