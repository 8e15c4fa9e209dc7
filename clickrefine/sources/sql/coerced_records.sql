WITH ${csv_views}
SELECT file_name, line_no, ${raw_columns}, bad_number FROM records
