SELECT ${raw_columns} FROM raw_events
