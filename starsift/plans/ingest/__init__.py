"""Ingestion and export between raw text files and typed tables."""
