"""End-to-end jobs composed from the operators, one per named query."""
