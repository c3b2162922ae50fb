"""Jobs that build the three derived tables: metrics, sector benchmarks and valuation scores."""
