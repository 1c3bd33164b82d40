"""Sources and sinks: Parquet tables, folders of files, HTTP services and SQL databases."""
