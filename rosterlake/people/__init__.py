"""Workforce analytics: retention, pay, careers, reporting lines and surveys."""
