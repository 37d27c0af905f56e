"""Reusable, table-agnostic DataFrame transformations.

Each operator assumes that keys may be heavily skewed and documents how it handles the skew.
"""
