"""Column expressions for rounding, timestamps, JSON fields, keys, tiers and the premium formula."""
