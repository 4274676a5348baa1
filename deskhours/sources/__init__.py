"""Sources and sinks: databases, CSV logs, report files and Parquet tables partitioned by day."""
