"""Data sources and sinks: Parquet tables, CSV feeds, databases and shared scratch space."""
