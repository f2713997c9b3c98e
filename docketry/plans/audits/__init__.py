"""Data quality checks on landed data: completeness, format drift and rejected records."""
