"""Storage for job results: Parquet tables with atomic commits, and scratch space."""
