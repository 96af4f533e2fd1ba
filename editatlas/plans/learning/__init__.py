"""Machine learning models trained on the input records."""
