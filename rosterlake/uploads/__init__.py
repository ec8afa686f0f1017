"""Validation and ingestion of CSV files uploaded by the sites."""
