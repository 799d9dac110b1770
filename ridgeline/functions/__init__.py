"""Column expressions: distance, calendar parts, temperature, masking and document paths."""
