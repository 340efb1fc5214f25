"""Stored tables that are updated incrementally from each new batch."""
