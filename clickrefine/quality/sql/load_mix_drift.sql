WITH shares AS (
    SELECT load_no, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY load_no, column_name) AS share
    FROM raw_events UNPIVOT INCLUDE NULLS (value FOR column_name IN (event_type, category_code, brand))
    GROUP BY load_no, column_name, value
),
loads AS (SELECT load_no, lag(load_no) OVER (ORDER BY load_no) AS previous_load FROM raw_events GROUP BY load_no),
now AS (SELECT load_no, previous_load, column_name, [value] AS value, share FROM loads JOIN shares USING (load_no)),
before AS (
    SELECT loads.load_no, previous_load, column_name, [value] AS value, share
    FROM loads JOIN shares ON shares.load_no = previous_load
)
SELECT load_no,
       column_name,
       previous_load,
       sum(abs(coalesce(now.share, 0) - coalesce(before.share, 0))) / 2 AS distance,
       count(*) FILTER (before.share IS NULL) AS new_values,
       count(*) FILTER (now.share IS NULL) AS lost_values
FROM now FULL JOIN before USING (load_no, previous_load, column_name, value)
WHERE previous_load IS NOT NULL
GROUP BY ALL
