SELECT product_id,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       last(category_id ORDER BY event_time, category_id) FILTER (category_id IS NOT NULL) AS category_id,
       last(category_code ORDER BY event_time, category_code) FILTER (category_code <> '') AS category_code,
       last(brand ORDER BY event_time, brand) FILTER (brand <> '') AS brand,
       last(price ORDER BY event_time, price) FILTER (price IS NOT NULL) AS price
FROM raw_events
WHERE ${is_valid}
GROUP BY product_id
