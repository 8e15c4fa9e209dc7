WITH ${event_views},
buyers AS (
    SELECT user_id,
           (max(max(event_date)) OVER () - max(event_date))::INTEGER AS recency_days,
           count(DISTINCT event_date) AS purchase_days,
           sum(round(amount::VARCHAR::DECIMAL(35, 18) * 100))::BIGINT AS spend_cents
    FROM refined
    WHERE kind = 'purchase' AND user_id > 0 AND amount IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
