SELECT *,
       string_split(category_code, '.')[1] AS top_category,
       string_split(category_code, '.')[2] AS sub_category
FROM raw_events
