"""Result storage: append-only Parquet folders and the journal that tracks them."""
