"""Output sinks: CSV exports and Parquet tables whose interrupted writes are safe to retry."""
