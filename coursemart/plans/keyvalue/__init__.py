"""Exports to the key-value progress store and queries against its dumps."""
