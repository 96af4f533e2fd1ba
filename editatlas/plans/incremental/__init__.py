"""Incremental updates of stored results through streaming and merge jobs."""
