"""Data quality checks for input files and stored tables."""
