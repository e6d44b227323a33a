"""Column expressions: exact amounts, times and JSON fields."""
