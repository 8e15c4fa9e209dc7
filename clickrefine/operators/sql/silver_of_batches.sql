-- Refines the raw rows in `batches`, applying the session cap within each value of its column `batch`.
SELECT ${silver_columns}
FROM batches
WHERE ${is_valid}
QUALIFY count(*) OVER (PARTITION BY batch, coalesce(user_session, '')) <= 5000
