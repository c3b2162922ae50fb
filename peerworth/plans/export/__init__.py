"""Exports to JSON and CSV, each verified by reading it back."""
