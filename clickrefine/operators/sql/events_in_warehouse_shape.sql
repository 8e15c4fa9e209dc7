SELECT event_time - to_microseconds(microsecond(event_time) % 1000000) AS event_time,
       event_type, product_id, category_id, category_code,
       string_split(category_code, '.')[1] AS top_category,
       string_split(category_code, '.')[2] AS sub_category,
       brand, price, user_id, user_session, event_date, event_hour, day_of_week
FROM (${events_with_calendar})
