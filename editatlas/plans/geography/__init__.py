"""Article locations: geotags, spatial containment and distance."""
