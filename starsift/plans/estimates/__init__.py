"""Approximate queries with stated error bounds, computed from bounded-size summaries."""
