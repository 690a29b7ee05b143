"""Declared source tables, star-table specifications, readers and writers."""
