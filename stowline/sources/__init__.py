"""Data sources and sinks: feeds, Parquet tables and databases."""
