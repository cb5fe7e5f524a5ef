"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

The operators take and return DataFrames. `jobs` applies them to the tables in a data folder.
"""
