"""Batch jobs over the raw metric readings."""
