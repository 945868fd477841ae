"""Structured Streaming jobs over the product-event log."""
