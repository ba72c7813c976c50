"""Data quality checks that explain what the reports exclude or double-count."""
