"""Column expressions: strict text parsing, deterministic randomness, vectors and indicators."""
