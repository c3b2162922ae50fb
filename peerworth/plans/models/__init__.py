"""Statistical models of statements and valuations."""
