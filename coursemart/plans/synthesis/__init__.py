"""Reproducible synthetic test warehouses of any size."""
