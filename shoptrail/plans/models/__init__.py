"""Machine learning jobs on the action log. Feature engineering, training and scoring run in Spark with fixed seeds."""

# Cutoff for time-based train/test splits: models train on data before this date.
DEFAULT_TEST_FROM = "2024-03-07"
