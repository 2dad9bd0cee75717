"""Structured Streaming jobs that update stored tables as new deliveries arrive."""
