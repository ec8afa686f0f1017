"""Shared column expressions, implemented with Spark's built-in functions."""
