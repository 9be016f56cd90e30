"""Column expressions: type labels and casts, text parsing, JSON fields, time and text helpers."""
