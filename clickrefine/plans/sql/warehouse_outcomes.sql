WITH arrivals AS (SELECT *, load_no > 28 AS batch FROM raw_events),
batches AS (${rows_above_earlier_batches}),
judged AS (
    SELECT *,
           CASE WHEN event_time < '1970-01-01' OR event_time >= '2106-02-07 06:28:16' THEN 'time_out_of_range'
                WHEN product_id < 0 THEN 'negative_product_id'
                WHEN category_id < 0 THEN 'negative_category_id'
                WHEN user_id < 0 THEN 'negative_user_id'
                ELSE 'loaded'
           END AS outcome
    FROM (${silver_of_batches})
)
SELECT * REPLACE (CASE WHEN outcome = 'loaded' THEN date_trunc('second', event_time) ELSE event_time END AS event_time)
FROM judged
