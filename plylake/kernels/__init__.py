"""Vectorised NumPy helpers that Spark tasks apply to one Arrow batch at a time."""
