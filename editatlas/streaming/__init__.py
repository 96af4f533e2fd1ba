"""Structured Streaming jobs that incrementally update stored tables from out-of-order data."""
