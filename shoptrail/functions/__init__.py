"""Column expressions that use only built-in Spark functions and never fail on malformed values."""
