"""Structured Streaming jobs that keep archives, cubes and reports up to date."""
