"""Additional peer comparison analyses."""
