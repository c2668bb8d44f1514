"""Column-level helpers: null handling, first-by-date picks, rounding."""
