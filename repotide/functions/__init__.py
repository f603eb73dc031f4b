"""Column expressions: calendar arithmetic, JSON parsing and surrogate keys."""
