"""Jobs that monitor Spark applications from their task, executor and SQL feeds."""
