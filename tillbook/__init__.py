"""Retail sales analytics on Spark: feed ingestion, data quality checks, reports, streaming jobs and models."""

__version__ = "0.1.0"
