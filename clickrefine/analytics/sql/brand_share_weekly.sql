WITH ${event_views},
sales AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start,
           top_category,
           lower(trim(brand, ' ')) AS brand,
           count(*) AS purchases,
           sum(paid) AS revenue
    FROM refined
    WHERE paid > 0
    GROUP BY ALL
),
shares AS (SELECT *, revenue / sum(revenue) OVER (PARTITION BY week_start, top_category) AS revenue_share FROM sales)
SELECT shares.*, previous_share
FROM shares
LEFT JOIN (SELECT week_start + 7 AS week_start, top_category, brand, revenue_share AS previous_share FROM shares)
    USING (week_start, top_category, brand)
