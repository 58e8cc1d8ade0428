"""Structured Streaming jobs. Each takes a subscription and sinks, and returns its streaming query."""
