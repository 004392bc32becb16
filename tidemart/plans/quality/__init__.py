"""Data quality checks for malformed, missing or inconsistent records."""
