"""Sources and sinks: Parquet tables, CSV landing folders and layered catalog tables."""
