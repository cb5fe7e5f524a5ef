"""Analysis tasks: analyst-defined filters and the five result tables computed for them."""
