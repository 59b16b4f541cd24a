"""Jobs that process raw Spark event log lines."""
