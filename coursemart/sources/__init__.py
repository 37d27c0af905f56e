"""Data sources and sinks: exports, the table store, feeds, text files and databases."""
