"""Reusable DataFrame transformations, independent of storage paths."""

# Page ids are unique only within a wiki.
PAGE_KEYS = ("wiki", "page")
