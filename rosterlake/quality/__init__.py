"""Data quality checks for issues that staging and the views would otherwise hide."""
