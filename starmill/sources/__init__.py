"""Readers and writers for source CSV files, staged Parquet and the published store."""
