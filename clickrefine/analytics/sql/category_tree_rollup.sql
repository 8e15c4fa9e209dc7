WITH ${event_views},
levels AS (
    SELECT *, unnest(generate_series(1, len(pieces)))::INTEGER AS depth
    FROM (SELECT *, string_split(category_code, '.') AS pieces FROM refined)
)
SELECT array_to_string(pieces[1:depth], '.') AS node,
       depth,
       count(*) AS events,
       count(*) FILTER (kind = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products,
       sum(paid) AS revenue
FROM levels
GROUP BY node, depth
