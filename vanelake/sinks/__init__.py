"""Append-only data sinks. Existing files are never overwritten or deleted."""
