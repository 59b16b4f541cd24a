"""Jobs that run a stream over a stored table until all available data is processed."""
