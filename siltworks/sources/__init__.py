"""Data sources and sinks: Parquet tables, JSON files, web services and databases."""
