"""Convert raw exports to typed tables."""
