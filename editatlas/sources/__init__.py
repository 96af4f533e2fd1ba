"""Readers and parsers that turn dumps, exports and lookup files into typed rows."""
