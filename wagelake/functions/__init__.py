"""Column expressions: token nulling, casts, calendar arithmetic, number text."""
