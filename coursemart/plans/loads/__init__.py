"""Idempotent loads that ingest the feeds into a persisted warehouse."""
