"""Structured Streaming jobs over the change feed and the call log."""
