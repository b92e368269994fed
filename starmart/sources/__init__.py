"""Sources and sinks: staging schemas, CSV landing and Parquet table storage."""
