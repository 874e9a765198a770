"""Structured Streaming jobs over landed order-line records."""
