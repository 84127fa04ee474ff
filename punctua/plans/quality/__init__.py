"""Data quality checks for the warehouse."""
