"""Data sources and sinks: CSV files, topics, Parquet tables and databases."""
