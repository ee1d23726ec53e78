"""Column expressions for match keys and row-level rules, built from native Spark functions."""
