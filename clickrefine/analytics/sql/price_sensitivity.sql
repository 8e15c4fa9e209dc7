WITH ${event_views},
cells AS (
    SELECT top_category,
           product_id,
           count(*) FILTER (kind = 'cart') / count(*) FILTER (kind = 'view') AS y,
           ln(avg(amount) FILTER (kind = 'view')) AS log_price
    FROM refined
    WHERE amount IS NOT NULL
    GROUP BY top_category, product_id, event_date
    HAVING bool_or(kind = 'view')
)
SELECT top_category,
       count(*) AS cells,
       avg(y) AS mean_cart_rate,
       CASE WHEN var_pop(x) >= 1e-9 THEN covar_pop(y, x) / var_pop(x) END AS slope
FROM (SELECT *, log_price - avg(log_price) OVER (PARTITION BY top_category, product_id) AS x FROM cells)
GROUP BY top_category
