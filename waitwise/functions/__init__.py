"""Column-level helpers: time, names and text parsing."""
