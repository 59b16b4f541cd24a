"""Jobs that flatten structs and expand arrays."""
