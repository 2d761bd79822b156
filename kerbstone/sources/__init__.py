"""Readers and writers for CSV, Parquet, versioned tables and SQL databases."""
