"""Reusable column expressions that define each value-level rule in one place."""
