WITH claims AS (
    SELECT 'category_code' AS check_name, category_id AS entity_id, category_code AS value FROM raw_events
    UNION ALL SELECT 'product_category', product_id, category_id::VARCHAR FROM raw_events
    UNION ALL SELECT 'product_brand', product_id, brand FROM raw_events
),
counted AS (SELECT *, count(*) AS n FROM claims WHERE entity_id IS NOT NULL AND value <> '' GROUP BY ALL)
SELECT check_name,
       entity_id,
       count(*) AS variants,
       sum(n)::BIGINT AS row_count,
       first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_rows
FROM counted
GROUP BY check_name, entity_id
HAVING count(*) > 1
