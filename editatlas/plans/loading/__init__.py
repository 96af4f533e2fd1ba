"""Load dumps, exports and lookup tables into a store, and validate them."""
