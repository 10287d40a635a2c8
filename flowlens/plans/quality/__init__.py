"""Data quality checks for input issues that would otherwise silently distort reports."""
