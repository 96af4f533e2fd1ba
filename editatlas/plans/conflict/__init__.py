"""Reverts, controversy scores and the editors involved."""
