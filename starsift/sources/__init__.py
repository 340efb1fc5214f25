"""I/O for text files, Parquet tables, versioned tables and scratch space."""
