"""User-level reports."""
