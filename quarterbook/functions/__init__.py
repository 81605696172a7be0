"""Column expressions: strict casts, JSON parsing and sort keys."""
