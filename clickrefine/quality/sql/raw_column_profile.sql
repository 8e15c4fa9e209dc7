WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE load_no)::VARCHAR FROM raw_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (${raw_columns}))
),
counted AS (
    SELECT *,
           count(value) OVER (PARTITION BY column_name, value) AS frequency,
           column_name IN ('event_type', 'category_code', 'brand', 'user_session') AS is_text
    FROM cells
)
SELECT column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       max(frequency) AS top_count,
       CASE WHEN is_text THEN count(*) FILTER (value = '') END AS empty_count,
       CASE WHEN is_text THEN coalesce(max(length(value)), 0) END::INTEGER AS max_length
FROM counted
GROUP BY column_name, is_text
