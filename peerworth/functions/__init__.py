"""Column expressions for formulas, labels, parsing and random number generation, all evaluated in the JVM."""
