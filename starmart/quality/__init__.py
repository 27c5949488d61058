"""Data quality: constraint checks, source profiling and duplicate detection."""
