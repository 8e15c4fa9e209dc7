"""Event sources and sinks: CSV files, Parquet tables, databases and the watermark store."""
