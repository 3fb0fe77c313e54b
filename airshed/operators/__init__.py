"""Generic table operators: keyed merges, surrogate keys, constraints, selection."""
