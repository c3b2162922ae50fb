"""Company fundamentals and peer valuation on Apache Spark."""

__version__ = "0.1.0"
