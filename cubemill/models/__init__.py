"""Models trained on the trip archive."""
