WITH ${event_views},
products AS (
    SELECT top_category,
           product_id,
           count(*) FILTER (kind = 'purchase') AS purchases,
           count(*) FILTER (kind = 'view') AS views,
           sum(paid) AS revenue
    FROM refined
    GROUP BY top_category, product_id
)
SELECT top_category,
       row_number() OVER (PARTITION BY top_category ORDER BY purchases DESC, views DESC, product_id)::INTEGER AS rank_no,
       product_id, purchases, views, revenue
FROM products
WHERE purchases > 0
QUALIFY rank_no <= 10
