"""Jobs that monitor streaming queries from their progress and lifecycle feeds."""
