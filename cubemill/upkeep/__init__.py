"""Batch jobs that repair and compact tables. Stop a table's stream before running one on it."""
