"""Jobs that validate, clean, load and merge tables."""
