"""Column expressions: time, calendar, derived columns, constraints and option pricing."""
