SELECT ${raw_columns},
       CASE WHEN event_time IS NULL THEN 'no_time'
            WHEN product_id IS NULL THEN 'no_product'
            WHEN NOT ${is_valid} THEN 'bad_type'
            WHEN count(*) FILTER (${is_valid}) OVER (PARTITION BY coalesce(user_session, '')) > 5000
                THEN 'heavy_session'
       END AS reason
FROM raw_events
QUALIFY reason IS NOT NULL
