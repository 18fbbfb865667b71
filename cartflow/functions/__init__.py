"""Column expressions for field parsing, time bucketing, cart scoring and revenue aggregation."""
