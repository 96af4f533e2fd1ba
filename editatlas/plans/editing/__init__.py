"""Edit activity by page, editor and editor country."""
