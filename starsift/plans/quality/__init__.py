"""Data quality checks that surface problems which aggregated reports would hide."""
