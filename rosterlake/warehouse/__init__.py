"""The star schema and the ten reporting views."""
