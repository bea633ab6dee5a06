"""Structured Streaming jobs that keep current-value tables up to date."""
