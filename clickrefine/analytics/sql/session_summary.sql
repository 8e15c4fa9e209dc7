WITH ${event_views}
SELECT user_session,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       count(*) FILTER (kind = 'view') AS views,
       count(*) FILTER (kind = 'cart') AS carts,
       count(*) FILTER (kind = 'remove_from_cart') AS removals,
       count(*) FILTER (kind = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products,
       first(product_id ORDER BY event_time, product_id) AS entry_product,
       first(product_id ORDER BY event_time DESC, product_id) AS exit_product,
       sum(paid) AS revenue
FROM refined
WHERE user_session <> ''
GROUP BY user_session
