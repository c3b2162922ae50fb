"""Ingest delivered CSV files into validated, typed tables."""
