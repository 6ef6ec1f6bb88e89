"""Idempotent writers, so any job can be safely rerun."""
