WITH ${csv_views}
SELECT file_name, line_no, time_text, event_time FROM records
