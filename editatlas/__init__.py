"""Geographic and edit-conflict analysis of wiki revision histories on Spark."""

__version__ = "0.1.0"
