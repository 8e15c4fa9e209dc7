WITH ${event_views},
purchases AS (
    SELECT row_number() OVER () AS purchase_no, user_id, product_id, event_time AS purchased_at
    FROM refined
    WHERE kind = 'purchase' AND user_id > 0
),
views AS (FROM refined WHERE kind = 'view')
SELECT purchases.user_id,
       purchases.product_id,
       purchased_at,
       count(event_time) AS touches,
       min(event_time) AS first_view_at,
       max(event_time) AS last_view_at,
       first(user_session ORDER BY event_time, user_session) AS first_session
FROM purchases
LEFT JOIN views
    ON views.user_id = purchases.user_id AND views.product_id = purchases.product_id
   AND event_time BETWEEN purchased_at - INTERVAL 168 HOUR AND purchased_at
GROUP BY purchase_no, purchases.user_id, purchases.product_id, purchased_at
