"""Session-level reports over the full action log."""
