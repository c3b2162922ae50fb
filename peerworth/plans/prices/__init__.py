"""Time series valuation and risk metrics derived from the quote feed."""
