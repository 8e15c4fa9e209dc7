WITH ${event_views},
carts AS (
    SELECT user_session,
           product_id,
           max(user_id) FILTER (user_id > 0) AS user_id,
           max(event_time) AS carted_at,
           count(*) AS cart_adds
    FROM refined
    WHERE kind = 'cart' AND user_session <> ''
    GROUP BY user_session, product_id
)
SELECT *,
       (SELECT min(event_time)
        FROM refined later
        WHERE kind = 'purchase' AND later.user_id = carts.user_id AND later.product_id = carts.product_id
          AND event_time > carted_at AND event_time <= carted_at + INTERVAL 168 HOUR) AS recovered_at
FROM carts
WHERE NOT EXISTS (
    FROM refined later
    WHERE kind IN ('purchase', 'remove_from_cart') AND event_time >= carted_at
      AND later.user_session = carts.user_session AND later.product_id = carts.product_id
)
