"""Data sources and sinks: Parquet tables, topics, databases and synthetic data."""
