"""Fast approximate queries with bounded error."""
