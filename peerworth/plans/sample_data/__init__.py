"""Synthetic load-test data generated from a company list of any size."""
