"""Structured Streaming jobs that monitor an input directory and update tables incrementally."""
