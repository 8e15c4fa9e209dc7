"""ETL jobs: ingestion, silver loads, dimension merges and table maintenance."""
