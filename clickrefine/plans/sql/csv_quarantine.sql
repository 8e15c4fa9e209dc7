WITH ${csv_views}
SELECT file_name,
       line_no,
       CASE WHEN no_time_column THEN 'no_time_column'
            WHEN surplus_fields THEN 'surplus_fields'
            WHEN bad_number THEN 'bad_number'
            WHEN bad_time THEN 'bad_time'
       END AS reason,
       line_text
FROM records
WHERE reason IS NOT NULL
