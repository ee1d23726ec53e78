"""Domain-independent Spark helpers: scratch space, skew-safe joins, ordering and graphs."""
