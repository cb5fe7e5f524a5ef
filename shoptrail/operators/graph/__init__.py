"""Graph algorithms implemented as iterative joins.

Each runs to convergence rather than for a fixed number of iterations, and checkpoints its state to
the shared scratch directory, so losing an executor costs at most one iteration.
"""
