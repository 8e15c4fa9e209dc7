WITH ${event_views},
viewed AS (
    SELECT user_session, product_id, min(event_time) AS viewed_at
    FROM refined
    WHERE kind = 'view' AND user_session <> ''
    GROUP BY ALL
),
carted AS (
    SELECT user_session, product_id, min(event_time) AS carted_at
    FROM viewed JOIN refined USING (user_session, product_id)
    WHERE kind = 'cart' AND event_time >= viewed_at
    GROUP BY ALL
),
purchased AS (
    SELECT user_session, product_id, min(event_time) AS purchased_at
    FROM carted JOIN refined USING (user_session, product_id)
    WHERE kind = 'purchase' AND event_time >= carted_at
    GROUP BY ALL
)
SELECT viewed_at::DATE AS event_date,
       count(*) AS viewed,
       count(carted_at) AS carted,
       count(purchased_at) AS purchased,
       count(carted_at) / count(*) AS cart_rate,
       count(purchased_at) / nullif(count(carted_at), 0) AS purchase_rate
FROM viewed
LEFT JOIN carted USING (user_session, product_id)
LEFT JOIN purchased USING (user_session, product_id)
GROUP BY event_date
