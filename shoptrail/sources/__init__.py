"""Input tables, result stores and the shared scratch folder."""
