"""Column expressions: recodes, labels, clamps, distance, NULL rules, CSV fields."""
