WITH ${csv_views}
SELECT * FROM audit
