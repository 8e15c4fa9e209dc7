WITH ${event_views},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM refined WHERE user_id > 0),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week,
       ((week - cohort_week) // 7)::INTEGER AS week_offset,
       cohort_users,
       count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, week_offset, cohort_users
