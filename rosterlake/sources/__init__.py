"""Input schema definitions and file I/O."""
