"""PySpark jobs for session analytics on e-commerce clickstream data."""

__version__ = "0.1.0"
