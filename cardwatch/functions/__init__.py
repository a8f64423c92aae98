"""Column expressions: keyed draws, calendar fields, money rounding, JSON payloads, statistics."""
