"""Coverage of countries and provinces by editions and contributors."""
