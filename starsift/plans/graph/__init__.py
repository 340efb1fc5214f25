"""Iterative jobs on the user-movie graph and the word co-occurrence graph.

Each iteration is checkpointed to the shared scratch directory, which truncates lineage and lets a
job survive executor loss.
"""
