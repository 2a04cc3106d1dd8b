"""Column expressions: conversions, file names, CSV text and common aggregates."""
