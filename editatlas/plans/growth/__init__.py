"""Yearly growth and activity trends."""
