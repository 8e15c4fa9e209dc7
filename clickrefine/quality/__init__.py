"""Data quality checks for the raw table and the load output."""
