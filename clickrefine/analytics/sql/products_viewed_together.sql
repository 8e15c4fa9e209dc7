WITH ${event_views},
items AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS viewers
    FROM refined
    WHERE kind = 'view' AND user_session <> ''
    GROUP BY user_session, product_id
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER AS rank_no,
       b.product_id AS other_product_id,
       count(*) AS shared_sessions,
       count(*) / sqrt(a.viewers * b.viewers) AS similarity
FROM items a JOIN items b ON a.user_session = b.user_session AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.viewers, b.viewers
HAVING count(*) >= 2
QUALIFY rank_no <= 10
