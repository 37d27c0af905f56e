"""Data quality checks for incoming rows and audits of stored tables."""
