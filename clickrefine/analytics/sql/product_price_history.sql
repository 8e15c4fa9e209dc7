WITH ${event_views},
points AS (
    SELECT product_id,
           event_time AS valid_from,
           max(amount) AS price,
           lag(max(amount)) OVER (PARTITION BY product_id ORDER BY event_time) AS previous_price
    FROM valid
    WHERE amount IS NOT NULL
    GROUP BY product_id, event_time
)
SELECT product_id,
       valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       price,
       previous_price
FROM points
WHERE price IS DISTINCT FROM previous_price
