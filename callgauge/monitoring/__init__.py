"""Health reports for Spark applications and streaming queries, built from the events they emit."""
