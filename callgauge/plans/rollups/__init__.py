"""Batch jobs that build, maintain and analyse ten-minute rollups."""
