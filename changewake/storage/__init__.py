"""Storage for job results: Parquet directories that are published atomically."""
