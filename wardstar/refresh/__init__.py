"""Incrementally refresh a loaded warehouse with change records and late-arriving data."""
