"""Multi-year analysis of companies and sectors."""
