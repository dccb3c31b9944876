"""Data quality checks for the source tables, and metrics for how defects affect the reports."""
