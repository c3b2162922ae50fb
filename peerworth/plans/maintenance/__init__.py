"""Keep the stored tables up to date from the feeds."""
