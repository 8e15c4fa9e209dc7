WITH ${event_views},
items AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS holders
    FROM refined
    WHERE kind = 'purchase' AND user_session <> ''
    GROUP BY user_session, product_id
),
total AS (SELECT count(DISTINCT user_session) FROM items)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS baskets,
       count(*) / (FROM total) AS support,
       count(*) / a.holders AS confidence_ab,
       count(*) / b.holders AS confidence_ba,
       count(*) * (FROM total) / (a.holders * b.holders) AS lift
FROM items a JOIN items b ON a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
