"""I/O for input tables, streaming input directories, stored tables and Spark event logs."""
