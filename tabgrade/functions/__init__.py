"""Column expressions and join helpers used across the library."""
