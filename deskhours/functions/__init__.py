"""Column expressions: clock arithmetic, exact rounding, report measures and text parsing."""
