"""Structured Streaming jobs over landed responses and the live feed of polled readings."""
