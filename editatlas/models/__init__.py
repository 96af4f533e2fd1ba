"""Models trained on edit histories and geotags, and evaluated on held-out data."""
