"""Reports on API calls, loads and data quality."""
