WITH ${event_views}
SELECT event_time, product_id, category_id, user_id, user_session, problem
FROM (
    SELECT *, 'negative_product_id' AS problem FROM refined WHERE product_id < 0
    UNION ALL SELECT *, 'negative_category_id' FROM refined WHERE category_id < 0
    UNION ALL SELECT *, 'negative_user_id' FROM refined WHERE user_id < 0
    UNION ALL SELECT *, 'fractional_second' FROM refined WHERE epoch_us(event_time) % 1000000 <> 0
    UNION ALL SELECT *, 'time_out_of_range' FROM refined WHERE epoch(event_time) < 0 OR epoch(event_time) >= 2 ^ 32
)
