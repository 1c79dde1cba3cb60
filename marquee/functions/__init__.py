"""Column helpers: labels, mappings, period bounds, day arithmetic and size formatting."""
