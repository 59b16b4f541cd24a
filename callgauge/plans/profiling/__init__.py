"""Data profiling jobs for exploratory analysis."""
