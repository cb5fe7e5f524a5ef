"""Exact Jaccard similarity self-join on word n-grams using vertical partitioning (based on Rong et al., 2017).

The entry points are `near_duplicate_groups` and `similar_pairs`. See their module, `join`, for an algorithm overview.
"""
