"""Structured Streaming jobs. Each function returns a ``StreamJob`` that can be run once or kept running."""
