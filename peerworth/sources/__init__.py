"""Readers and writers for Parquet databases, CSV files and deliveries, and the JSON export."""
