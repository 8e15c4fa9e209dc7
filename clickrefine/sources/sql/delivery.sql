CASE WHEN load_no <= 14 THEN 1 WHEN load_no <= 28 THEN 2 ELSE 3 END
