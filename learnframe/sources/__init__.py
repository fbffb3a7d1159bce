"""Readers and writers for tables, field declarations, models and long-running job state."""
