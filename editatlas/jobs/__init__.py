"""Idempotent batch jobs that validate their input and write to a store."""
